from pyspark.sql import functions as F

from courtside.llm.line_dedup import _lines, repeated_lines, without_repeated_lines
from tests.llm.plain import shingle_set, similar, word_list


def test_removed_lines_equal_brute_force(documents):
    docs = documents.select(F.col("doc_id").alias("id"), "text")
    rows = {tuple(r) for r in docs.select("id", F.xxhash64("text"), "text").collect()}
    earlier, expected = [], {}
    for i, h, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        for n, line in enumerate((text or "").split("\n")):
            if word_list(line):
                own = shingle_set(line, 1)
                if any(similar(own, other) for other in earlier):
                    expected.setdefault((i, h), []).append(n)
                earlier.append(own)
    assert {(r.id, r.text_hash): r.lines for r in repeated_lines(docs).collect()} == expected
    assert expected


def test_one_changed_word_does_not_hide_a_repeat(spark):
    line = "all seats in the upper ring are sold out for tonight again"
    docs = spark.createDataFrame([(1, line), (2, f"own words of the second text\n{line.replace('ring', 'tier')}")], "id long, text string")
    assert [(r.id, r.lines) for r in repeated_lines(docs).collect()] == [(2, [1])]


def test_short_lines_go_by_the_same_rule(spark):
    docs = [(1, "All rights reserved.\nno\n\nno no no no no"), (2, "\nall  RIGHTS reserved.\nreserved. all rights\nNo\nno yes\nall rights")]
    docs += [(3, "one two three four"), (4, "four three two one five\nfour three two")]
    found = repeated_lines(spark.createDataFrame(docs, "id long, text string")).collect()
    assert sorted((r.id, r.lines) for r in found) == [(1, [3]), (2, [1, 2, 3]), (4, [0])]


def test_lines_are_cut_and_other_columns_stay(spark):
    line = "one two three four five six seven"
    rows = [(1, f"{line}\nshort", "x"), (2, f"own text\n{line}\nshort", "y"), (3, None, "z"), (4, line, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = sorted(tuple(r) for r in without_repeated_lines(docs).collect())
    assert got == [(1, f"{line}\nshort", "x"), (2, "own text", "y"), (3, None, "z"), (4, "", None)]


def test_empty_table(no_documents):
    assert without_repeated_lines(no_documents).count() == 0


def test_long_lines_without_common_words_are_told_apart_by_their_bits(spark):
    lines = [" ".join(f"w{i}x{k}" for k in range(100)) for i in range(60)]  # made-up words, none of them in two lines
    rows = _lines(spark.createDataFrame([(1, "\n".join(lines))], "id long, text string"), 0.8).select("size", "bits").collect()
    alike = [180 * ((x.bits ^ y.bits) % (1 << 64)).bit_count() <= 20 * (x.size + y.size) for i, x in enumerate(rows) for y in rows[:i]]
    assert len(alike) == 1770 and sum(alike) < 100
