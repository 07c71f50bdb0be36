"""The rule ledger against a plain word-by-word version."""

import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm import quality_rules as rules


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


# Made-up texts with repeats, symbols and unusual white space.
ODD = [None, "", " \n\t", "one", "a b c d e f g h " * 3, "x " * 9, "x " * 4000, "same line\nsame line\n\n \nsame line",
       "a\x0bb\x0cc\xa0d e f", "# * $$ 😀😀 % &|<>", "a b c d e f g h i a b c d e f g h j b c d e f g h j", "\r\na\r\na"]


def test_measurements_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string"))
    ledger = rules.quality_ledger(docs.withColumn("n_words", F.lit("other")))
    for r in ledger.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(r.text)


def test_policies_and_ablations_follow_the_bits(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, good), (2, "short"), (3, good + " #" * 12), (4, "a b c d e f g h " * 9),
                                  (None, None), (1, good)], "doc_id long, text string")
    assert [r.doc_id for r in rules.passing(docs).collect()] == [1, 1]
    assert rules.passing(docs).columns == docs.columns
    assert sorted(r.doc_id for r in rules.passing(docs, 1).collect()) == [1, 1, 3]
    found = {r.rule: (r.failing, r.rejected_alone) for r in rules.rule_ablations(rules.quality_ledger(docs)).collect()}
    assert found["few_words"] == (2, 2) and found["many_symbols"] == (1, 1)
    assert rules.passing(docs.limit(0)).count() == 0


def test_good_documents_stay(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    verdicts = rules.document_quality(spark, data_dir).join(labels, "doc_id").where("n_words >= 20")
    kept = {r.quality: r.kept for r in verdicts.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1
