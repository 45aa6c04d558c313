"""Test bottom-k sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql.functions import aggregate, array, col, collect_list

from featloom.llm.fingerprints import BottomKSketcher, sketch_to_hex
from featloom.session import create_small_dataframe
from tests.llm.corpus import create_documents_df, generate_words, split_on_whitespace


def shingles(text):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def collect_sketch_estimates(spark, sketcher, pairs):
    texts = create_small_dataframe(spark, pairs, "a STRING, b STRING")
    a, b = col("a"), col("b")
    sketches = texts.select(
        sketcher.sketch(a).alias("a"), sketcher.sketch(b).alias("b")
    )
    return sketches.select(
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_count(a),
    ).collect()


@pytest.mark.parametrize("size, k, error", [(40, 128, 1e-12), (6000, 1024, 0.1)])
def test_estimates_are_exact_for_small_sets_and_close_for_large_ones(
    spark, size, k, error
):
    words = generate_words(0, 3 * size)
    pairs = [
        (" ".join(words[:size]), " ".join(words[start:]))
        for start in (0, size // 4, size // 2, size)
    ]
    for (a, b), (resemblance, containment, count) in zip(
        pairs, collect_sketch_estimates(spark, BottomKSketcher(k), pairs)
    ):
        shingles_a, shingles_b = shingles(a), shingles(b)
        assert resemblance == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=error / 2
        )
        assert containment == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a), abs=error
        )
        assert count == pytest.approx(len(shingles_a), rel=error)


def test_empty_and_short_texts(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", None),
        ("Two  WORDS", "two\nwords"),
        ("a b", "b a"),
    ]
    expected = [(1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1), (0, 0, 1)]
    assert (
        list(map(tuple, collect_sketch_estimates(spark, BottomKSketcher(), pairs)))
        == expected
    )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    sketcher = BottomKSketcher(32)
    words = generate_words(1, 1000)
    rows = [
        ("book", " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ] + [(None, "")]
    chunks = create_small_dataframe(spark, rows, "hash STRING, text STRING").withColumn(
        "sketch", sketcher.sketch(col("text"))
    )
    expected = (
        create_documents_df(spark, [" ".join(words)])
        .select(sketcher.sketch(col("text")))
        .first()[0]
    )
    assert dict(sketcher.merge_groups(chunks, ["hash"]).collect()) == {
        "book": expected,
        None: [],
    }
    merged = aggregate(
        collect_list("sketch"),
        array().cast("ARRAY<BIGINT>"),
        lambda a, b: sketcher.merge(a, b),
    )
    assert chunks.agg(merged).first()[0] == expected


def test_chunked_sketches_match_unchunked_on_edge_cases(odd_docs):
    unchunked, chunked = (
        BottomKSketcher(part_bytes=size).sketch(col("text")) for size in (1 << 30, 3)
    )
    rows = odd_docs.select(
        "text", unchunked, chunked, sketch_to_hex(unchunked)
    ).collect()
    assert len(rows) == odd_docs.count()
    for text, sketch, merged, hex_sketch in rows:
        assert sketch == merged == sorted(set(sketch)) and len(sketch) == min(
            len(shingles(text)), 128
        )
        assert hex_sketch == "".join(f"{value:016x}" for value in sketch)


def test_empty_table(spark):
    sketches = create_documents_df(spark, []).withColumn(
        "sketch", BottomKSketcher().sketch(col("text"))
    )
    assert BottomKSketcher().merge_groups(sketches, ["source"]).collect() == []
