"""The stages hand on documents whose decisions took effect."""

import hashlib

import corpus_pipeline
from tablewise.llm.corpus import read_corpus
from tablewise.session import materialize


def test_stages(spark, small_dir):
    docs = read_corpus(spark, small_dir)
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        previous, docs = docs, materialize(stage(spark, docs, small_dir))
        kept.append(docs.count())
        if name != "token ids":
            assert docs.columns == columns
    assert kept[0] > kept[1] > kept[2] >= kept[3] > 0
    texts = sorted(hashlib.sha256(row.text.encode()).hexdigest() for row in previous.collect())
    assert texts == sorted(row.decoded_sha256 for row in docs.collect())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
    assert docs.count() == 0


def test_odd_rows_and_clashing_names(spark):
    """Made-up documents with nulls in every column, repeated rows, equal texts
    and extra columns named like those that the stages use themselves."""
    words = [f"word{i % 97} of{i % 31}" for i in range(60)]
    rows = [(i, " ".join(words[i:] + [f"end{i}"]), None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", 3) for i in range(30)]
    rows += [(None, "a text without an id, " * 12, "en", "s0", None), (50, None, None, None, None), (51, "", "en", "s1", 0), rows[3], rows[3],
             (52, rows[4][1], "de", "s1", 9)]
    extra = ["size", "copies", "piece", "doc", "rank", "text_key", "copy", "turn", "label", "node", "_rows", "kept", "id"]
    docs = spark.createDataFrame([(*row, *range(len(extra))) for row in rows],
                                 ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *[f"{c} int" for c in extra]]))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        if name != "token ids":
            assert docs.columns == columns, name
            assert {tuple(row[c] for c in extra) for row in docs.collect()} <= {tuple(range(len(extra)))}, name


def test_short_passages_of_many_words_go(spark):
    """Made-up documents that share 55 short words, fewer than 400 bytes."""
    passage = " ".join(f"w{i}" for i in range(55))
    assert len(passage) < 400
    rows = [(i, f"start{i}  of\n{i} {passage}\tend{i}\n", "en", "s0", 0) for i in (3, 1, 2)] + [(4, passage, "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = {row.doc_id: row for row in corpus_pipeline.strip_repeated_strings(spark, docs, "").collect()}
    assert {i: row.text for i, row in left.items()} == {
        1: rows[1][1], 2: "start2  of\n2 end2\n", 3: "start3  of\n3 end3\n"}
    assert all(row.n_chars == len(row.text) for row in left.values())
