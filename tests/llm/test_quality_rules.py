import re
from collections import Counter

from pyspark.sql import functions as F

from ordermart.llm.quality_rules import cascade, judged_documents, keep_good_texts, rule_order, text_rules
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(spark, tmp_path):
    words = "a b c d e f g h i j k l m n o p"
    texts = [*ODD_TEXTS, f"{words} {words}", f"x {words}\ny {words}\n", "a a a a a a a a a a a a", "ä|b 😀 #1", f"{words}\n \n{words}\n{words}", "a b c d e x a b c d e b c d e x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged_documents(spark, str(tmp_path)).collect()}
    assert got == {n: plain_measures(text) for n, text in enumerate(texts)}


def test_only_poor_texts_go(spark):
    prose = "The quick brown fox jumps over a lazy dog while seven wizards box with jugs of liquor."
    made = {1: prose, 2: "too short", 3: prose.replace(" ", " | "), 4: f"{prose}\n{prose}\n{prose}", 5: None, 6: "w" * 40 + f" {'v' * 50} " * 12, 7: prose}
    docs = spark.createDataFrame([(n, text, n) for n, text in made.items()], "doc_id long, text string, kept long")
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7]


def test_scripts_without_spaces_may_have_long_words(spark):
    chinese = "清晨的阳光照在安静的小河上，渔夫们已经开始准备一天的工作。 孩子们沿着石板路走向学校，一路上谈论着昨天看到的彩虹。 市场里飘着新鲜面包的香味，老人坐在树下慢慢地喝着热茶。 "
    chinese += "图书馆的门刚刚打开，几位学生便走进去寻找关于历史的书籍。 下午忽然下起了小雨，街上的行人纷纷撑开了各种颜色的雨伞。 "
    chinese += "傍晚时分云层散去，远处的山峰在夕阳中显得格外清楚。 邻居们聚在院子里分享晚餐，讲述各自年轻时候的故事。 夜里星星布满天空，村庄渐渐安静下来只剩下虫鸣。 "
    chinese += "明天大家还要早起收割稻谷，所以都早早地回家休息了。 这样平凡而温暖的日子，在这里已经延续了许多年。"
    thai = " ".join(f"{word}เดินทางไปตลาดในตอนเช้าทุกวัน" for word in "พ่อ แม่ พี่ น้อง ลุง ป้า น้า อา ปู่ ย่า ตา".split())
    noise = " ".join(f"{n:x}" * 20 for n in range(20, 40))
    docs = spark.createDataFrame([(1, chinese), (2, thai), (3, noise), (4, f"{noise} 中文")], "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_good_texts(docs).collect()) == [1, 2]


def test_the_order_follows_gain_and_never_changes_the_verdict(spark, odd_docs, no_docs):
    def rules(text):
        slow = F.aggregate(F.sequence(F.lit(1), F.lit(60_000)), F.lit(0), lambda total, n: total + n % 7) > 0
        return {"slow": slow & text.contains("one"), "never": F.lit(False), "null": F.lit(None).cast("boolean"), "quick": text.contains("one")}

    texts = odd_docs.where("text IS NOT NULL")
    assert rule_order(texts, rules)[0] == "quick"
    assert rule_order(no_docs, rules) == ["slow", "never", "null", "quick"]
    assert sorted(r.text for r in odd_docs.where(~cascade(odd_docs, rules)).collect()) == ["one", "one two", "one two"]


def test_no_python_runs(odd_docs, capsys):
    keep_good_texts(odd_docs).explain()
    assert "Python" not in capsys.readouterr().out
    assert set(text_rules(F.lit("x"))) == {"words", "repeats", "symbols", "repeated lines", "word length"}
