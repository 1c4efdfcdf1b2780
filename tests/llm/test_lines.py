"""Repeated passages go, first copies and everything else stay."""

from martkit.llm import lines


def prose(name, words):
    return " ".join(f"{name}{i}" for i in range(words))


def cleaned(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    return [(r.doc_id, r.text) for r in lines.remove_repeated_lines(frame).orderBy("doc_id", "text").collect()]


def test_later_copies_of_a_passage_are_cut(spark):
    passage = prose("shared", 55)
    rows = [(i, f"{prose(f'a{i}-', 30)}\n{passage}\n{prose(f'b{i}-', 5)}", "x") for i in range(4)]
    found = cleaned(spark, rows)
    assert found[0] == rows[0][:2]
    for i in range(1, 4):
        assert found[i] == (i, f"{prose(f'a{i}-', 30)}\n{prose(f'b{i}-', 5)}")


def test_passages_in_mid_line_are_cut_at_any_offset(spark):
    rows = []
    for i in range(40):
        passage = prose(f"shared{i}-", 50 + i % 3 * 25)
        rows.append((i, f"{prose(f'a{i}-', 7 * i)} {passage} {prose(f'b{i}-', 20)}", "x"))
        rows.append((100 + i, f"{prose(f'c{i}-', 3 + i)} {passage} {prose(f'd{i}-', 20)}", "x"))
    found = dict(cleaned(spark, rows))
    for i, text, _ in rows:
        if i < 100:
            assert found[i] == text
        else:
            kept = found[i].split()
            assert [w for w in kept if w[0] != "s"] == [w for w in text.split() if w[0] != "s"]
            assert sum(w[0] == "s" for w in kept) <= 2 * (lines.SPREAD_WORDS - 1)


def test_odd_rows(spark):
    long = prose("long", 40_000)
    rows = [
        (None, prose("none", 60), None),
        (1, None, None),
        (2, "", None),
        (3, "  \n\n short line\nshort line\n", None),
        (4, "short line\n" + prose("c", 20), None),
        (5, long, None),
        (6, long, None),
        (7, "same\n" * 9, None),
        (8, prose("twin", 60), None),
        (8, prose("twin", 60), None),
        (8, "another text under the same id", None),
    ]
    expected = [r[:2] for r in rows]
    expected[6] = (6, "")
    expected[7] = (7, "same\n" * 3)
    assert sorted(cleaned(spark, rows), key=str) == sorted(expected, key=str)


def test_wrapped_lines_join_to_the_text(spark):
    texts = [(" \n a b\tc\n\n" + "w " * 40 + "\nend \n",), ("x",), ("",), (" ",)]
    frame = spark.createDataFrame(texts, "text string")
    for row in frame.select("text", lines.wrapped_lines(frame.text).alias("lines")).collect():
        assert "".join(row.lines) == row.text


def test_no_documents(spark):
    assert cleaned(spark, []) == []


def test_runs_again_on_its_own_result(spark):
    rows = [(i, prose("shared", 60), "x") for i in range(3)]
    once = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines string"))
    twice = lines.remove_repeated_lines(once)
    assert twice.columns == once.columns
    assert [(r.text, r.n_removed_lines) for r in twice.orderBy("doc_id").collect()] == [(rows[0][1], 0), ("", 0), ("", 0)]


def test_rows_with_one_id_keep_their_own_places(spark):
    passage = prose("shared", 60)
    rows = [(1, passage, "x"), (1, f"{prose('a', 20)}\n{passage}", "x"), (1, prose("b", 90), "x"), (2, prose("b", 90), "x")]
    found = cleaned(spark, rows)
    # Either of the first two may come first.
    assert sum(passage in text for _, text in found) == 1
    assert (1, prose("b", 90)) in found and (2, "") in found
