"""Dropping frequent lines, against a plain count over small made-up documents."""

import random
from collections import Counter

from leadflow.llm import line_dedup
from leadflow.session import fresh_dir

COLUMNS = "doc_id long, text string, k0 int, row string"


def made_up_docs():
    """Texts from few lines, in which blanks, case, repeats, line ends and letters beyond ASCII vary."""
    rng = random.Random(5)
    common = ["Read more", " read MORE\t", "Ärger", "ärger", "\x0bx\r", "", "  ", " ", "all rights reserved"]
    rows = []
    for k in range(60):
        lines = rng.choices(common, k=rng.randint(0, 6)) + [f"line {rng.randint(0, 30)}", f"own line {k}"]
        rng.shuffle(lines)
        rows.append((k, "\n".join(lines), 1, "x"))
    rows += [(100, None, None, None), (101, "", 1, ""), (102, "\n\n", 1, ""), (None, "Read more\nno id", 1, "")]
    return [*rows, rows[0], (103, "\n".join(f"word {k}" for k in range(20_000)), 1, "")]


def expected(rows, min_docs, min_chars=1):
    upper = {k: k + 32 for k in range(65, 91)}

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(upper)

    counts = Counter()
    for _, text, *_ in rows:
        counts.update({key(line) for line in (text or "").split("\n")})
    gone = {k for k, n in counts.items() if n >= min_docs and len(k) >= min_chars}
    result = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in gone]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(result)


def test_lines_of_many_documents_go(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, COLUMNS)
    for min_docs, min_chars, batches in ((10, 1, 4), (3, 1, 7), (10, 0, 1), (2, 8, 13)):
        got = line_dedup.without_frequent_lines(docs, fresh_dir(spark, "lines"), min_docs=min_docs, min_chars=min_chars, batches=batches)
        assert Counter(map(tuple, got.collect())) == expected(rows, min_docs, min_chars)


def test_no_documents(spark):
    assert line_dedup.without_frequent_lines(spark.createDataFrame([], COLUMNS), fresh_dir(spark, "lines")).collect() == []


def test_runs_are_merged_level_by_level(spark):
    runs = line_dedup.LineRuns(spark, fresh_dir(spark, "runs"), min_docs=5)
    for batch in range(7):
        runs.add(spark.createDataFrame([(k, 0, 1 + (k == 1)) for k in range(batch + 1)], "k0 long, k1 long, docs long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert sorted(r["k0"] for r in runs.frequent().collect()) == [0, 1, 2]
    # Hash 0 was known to be frequent after the first merge at the latest, so later runs don't hold it.
    assert spark.read.parquet(*runs.levels[0]).where("k0 = 1").count() == 0
