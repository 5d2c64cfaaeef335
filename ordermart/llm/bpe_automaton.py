"""Encode and decode text with a deterministic automaton defined by BPE merges.

The automaton reads tokens. It starts as one state that every base symbol leads
back to, and takes in the merges in order. The merge of u and v into w adds a
gadget: wherever a path u, v exists, an arc w leads to where that path ended,
and u now leads to a copy of its target without the arc v. In the end exactly one
path spells each word, and its labels are the tokens that the merges produce.

All arcs of one label lead to the same state, so the last label stands for the
state, and whether a state has an arc follows from the order of the merges. Arcs
are worked out when a word first needs them and then looked up in a table.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField
from tokenizers import Tokenizer

from ordermart.llm.texts import PieceMemo, map_texts, read_tokenizer
from ordermart.llm.word_pieces import check_splitting, pieces
from ordermart.sources.tables import read_table

#: Arcs kept in the table at most; beyond it the table starts afresh.
MOST_ARCS = 1_000_000

#: Stands for the end of a word where texts are compared; no label contains it.
END = "\n"

#: Printable ASCII and Latin letters in their composed forms, which normalizing only turns into lower case.
PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")

#: The tokenizer's own splitting pattern, for lower-case text of such characters.
PLAIN_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")


class MergeAutomaton:
    """The automaton of a BPE model whose words end in a suffix of their own.

    `vocabulary` maps labels to ids, `merges` lists pairs of labels, first merge first,
    and `word_end` is the suffix of labels that close a word.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        unused: set[int] = set()  # labels whose parts never meet, as earlier merges take them away
        for order, (left, right) in enumerate(merges):
            pair, made = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if made in self.parts:
                raise ValueError(f"two merges make {left + right!r}")
            if not unused.isdisjoint(pair) or not self.derive_arc(*pair):
                unused.add(made)
            self.rank[pair] = order
            self.parts[made] = (order, *pair)
        self.arcs: dict[tuple[int, int], bool] = {}
        #: Every label by its text, and -1 for texts that only begin labels.
        self.spelled: dict[str, int] = {}
        for label, number in vocabulary.items():
            text = label.removesuffix(word_end) + END if label.endswith(word_end) else label
            if number not in unused:
                self.spelled[text] = number
            for size in range(1, len(text)):
                self.spelled.setdefault(text[:size], -1)
        #: The length of each label, and the longest other label that it begins with.
        self.sizes = {number: len(text) for text, number in self.spelled.items() if number >= 0}
        self.shorter: dict[int, int] = {}
        for text, number in self.spelled.items():
            begins = (self.spelled[text[:size]] for size in range(len(text) - 1, 0, -1))
            if number >= 0 and (shorter := next((x for x in begins if x >= 0), -1)) >= 0:
                self.shorter[number] = shorter

    def derive_arc(self, last: int, label: int) -> bool:
        """Undo the gadgets from the newest to the oldest, down to two base symbols.

        A merge of the pair itself has taken the arc away if it came before the gadget that
        was undone last. A run of equal symbols merges from the left, hence `reach`.
        """
        reach = len(self.rank)
        while True:
            if self.rank.get((last, label), reach) < reach:
                return False
            last_born, label_born = (self.parts.get(x, (-1, 0, 0)) for x in (last, label))
            if last_born[0] == label_born[0] == -1:
                return True
            if last_born[0] > label_born[0]:
                reach, last = last_born[0], last_born[2]
            else:
                reach, label = label_born[0] + 1, label_born[1]

    def encode(self, word: str) -> list[int]:
        """The ids along the one path that spells `word`, which is not empty.

        The walk prefers long labels and turns back at dead ends. Only one path leads to each
        position, so a position from which the walk has turned back is never tried again.
        """
        text = word + END
        spelled, shorter, arcs, size = self.spelled.get, self.shorter, self.arcs, len(text)
        path: list[int] = []
        ends = [0]
        dead: set[int] = set()
        label = -1
        while True:
            start = ends[-1]
            if label < 0:  # the longest label from here
                end, seen = start + 1, spelled(text[start : start + 1])
                while seen is not None:
                    if seen >= 0:
                        label = seen
                    end += 1
                    seen = spelled(text[start:end]) if end <= size else None
            else:  # the next shorter one
                label = shorter.get(label, -1)
            while label >= 0:
                end = start + self.sizes[label]
                if end not in dead:
                    if not path:
                        break
                    key = path[-1], label
                    found = arcs.get(key)
                    if found is None:
                        found = arcs[key] = self.derive_arc(*key)
                    if found:
                        break
                label = shorter.get(label, -1)
            if label >= 0:
                path.append(label)
                ends.append(end)
                if end == size:
                    return path
                label = -1
            elif path:
                dead.add(ends.pop())
                label = path.pop()
            else:
                raise ValueError(f"no path spells {word!r}")

    def trim(self) -> None:
        """Start the table of arcs afresh if it has grown too large."""
        if len(self.arcs) > MOST_ARCS:
            self.arcs.clear()


class WordEncoder:
    """Encodes stretches of text without white space: special strings, normalizing, splitting, automaton."""

    def __init__(self, tokenizer_json: str):
        check_splitting(tokenizer_json)
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if spec["decoder"] or spec["post_processor"]:
            raise ValueError("the automaton has neither decoder nor post-processor")
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.splitter = Tokenizer.from_str(tokenizer_json)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if longest_first else r"(?!)()")
        self.labels = {number: label for label, number in (model["vocab"] | self.special).items()}
        #: Non-ASCII letters as the characters that stand for their bytes.
        self.byte_letters = {code: self.splitter.pre_tokenizer.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x180)}
        self.packed = {number: number.to_bytes(4, "little") for number in self.labels}
        self.memo = PieceMemo(self.encoded)

    def split(self, stretch: str) -> list[str | int]:
        """The words of a stretch as the automaton reads them, and the ids of special strings."""
        if PLAIN.fullmatch(stretch) and not self.cut.search(stretch):
            words = PLAIN_WORD.findall(stretch.lower())
            return words if stretch.isascii() else [word.translate(self.byte_letters) for word in words]
        found: list[str | int] = []
        for part in self.cut.split(stretch):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                normal = self.splitter.normalizer.normalize_str(part)
                found += [word for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(normal)]
        return found

    def encoded(self, stretches: list[str]) -> list[tuple[bytes, str]]:
        """Per stretch the ids as little-endian 32-bit integers, and their labels separated by spaces."""
        encode, packed, labels = self.automaton.encode, self.packed, self.labels
        found = []
        for stretch in stretches:
            ids = [x for word in self.split(stretch) for x in (encode(word) if isinstance(word, str) else [word])]
            found.append((b"".join([packed[x] for x in ids]), " ".join([labels[x] for x in ids])))
        self.automaton.trim()
        return found


@lru_cache(maxsize=2)
def load_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def encode_texts(texts: list[str], tokenizer_json: str) -> list[tuple[bytes, str]]:
    """Per text the ids as little-endian 32-bit integers, and the decoded text: the labels of the arcs taken."""
    words = [pieces(text) for text in texts]
    known = load_encoder(tokenizer_json).memo.learn(set().union(*words))
    found = []
    for own in words:
        made = [known[word] for word in own]
        found.append((b"".join([ids for ids, _ in made]), " ".join([labels for ids, labels in made if ids])))
    return found


def encode_documents(docs: DataFrame, tokenizer_json: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, n_tokens, and digests of its ids and of the text decoded from them.

    ids_sha256 covers the ids as little-endian unsigned 32-bit integers, decoded_sha256 the
    decoded text in UTF-8. Null and empty texts have no tokens and an empty decoded text.
    Repeated rows are encoded one by one; an empty table gives no rows.
    """

    def handle(texts: list[str]) -> list[pa.Array]:
        made = encode_texts(texts, tokenizer_json)
        return [
            pa.array([len(ids) // 4 for ids, _ in made], pa.int64()),
            pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in made], pa.string()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for _, text in made], pa.string()),
        ]

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    return map_texts(docs, handle, fields, id_column, text_column)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of all documents through the word BPE automaton, as digests."""
    return encode_documents(read_table(spark, data_dir, "documents"), read_tokenizer("word_bpe_49k.json"))
