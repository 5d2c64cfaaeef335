"""Cut texts into pieces that a lower-casing word tokenizer encodes independently.

Such a tokenizer drops white space, and never joins letters with what is no letter. So the ids of
a text are those of its pieces in turn, and the ids of frequent pieces can be remembered.
"""

from __future__ import annotations

import json
import re

from ordermart.llm.texts import WORD

#: How the tokenizer splits normalized text into words.
SPLITTING = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"

#: Latin letters before an ASCII character that is none, or else all up to white space.
PIECE = re.compile("[a-zß-öø-įı-ſ]++(?=[\\x00-\\x7F]|\\Z)|[^\\x20\\x09-\\x0D]+")


def check_splitting(tokenizer_json: str) -> None:
    """Raise ValueError if the tokenizer does not split and normalize as pieces need."""
    spec = json.loads(tokenizer_json)
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    patterns = [step.get("pattern") for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if steps != ["NFC", "Replace", "Lowercase"] or patterns != [{"Regex": SPLITTING}, None] or not spec["model"]["end_of_word_suffix"]:
        raise ValueError("this needs a BPE tokenizer with word ends that lower-cases and splits off letters")


def pieces(text: str) -> list[str]:
    """The pieces of a text, in lower case where that cannot change the ids.

    Special strings are told by their case, and Σ becomes σ or ς depending on its place.
    """
    if "<|" in text or "Σ" in text:
        return WORD.findall(text)
    return PIECE.findall(text.lower())
