"""Test chaining against a quadratic dynamic programming reference, and passage coverage of every exact repeat."""

import random
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from featloom.llm import candidates, chaining, crowds, passages
from featloom.llm.batches import hash_shingles, hash_words
from featloom.llm.chaining import Aligner, Match, chain_matches
from featloom.llm.passages import remove_passages, find_repeated_passages
from featloom.llm.queries import shared_passages
from featloom.session import materialize, shared_dir
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    check_passthrough_and_count_rows,
    split_on_whitespace,
)
from tests.support import data_dir, read_rows, collect_records


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def assert_finds_every_exact_repeat(texts, actual):
    occurrences = defaultdict(list)
    for doc_id, words in sorted(texts.items()):
        for start in range(len(words) - 49):
            occurrences[hash(tuple(words[start : start + 50]))].append((doc_id, start))
    covered = defaultdict(set)
    for row in actual:
        covered[row["doc_id"]].update(range(row["start"], row["end"]))
    reported_ids = set(covered) | {row["source_doc_id"] for row in actual}
    for (first_doc_id, _), *repeats in occurrences.values():
        for doc_id, start in repeats:
            if doc_id != first_doc_id:
                assert first_doc_id in reported_ids and covered[doc_id].issuperset(
                    range(start, start + 50)
                ), (doc_id, start)


def make_texts_with_passages(snippets):
    """Build one synthetic document per snippet, inserted at word offset 20 between words unique to that document."""
    filler = [[f"{n}.{i}" for i in range(40)] for n in range(len(snippets))]
    return {
        n: [*filler[n][:20], *snippet, *filler[n][20:]]
        for n, snippet in enumerate(snippets)
    }


def replace_words(words, positions, prefix="edit"):
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def verified_passages(spark, texts):
    actual = collect_records(
        find_repeated_passages(
            create_documents_df(spark, map(" ".join, texts.values()))
        ),
        "doc_id",
        "start",
    )
    for row in actual:
        passage = texts[row["doc_id"]][row["start"] : row["end"]]
        source = texts[row["source_doc_id"]][row["source_start"] : row["source_end"]]
        assert (
            len(passage) >= 50
            and edit_distance(passage, source) <= row["edits"]
            and row["identity"] >= 0.8
        )
    return actual


def test_first_chain_has_optimal_score():
    def get_gaps(before, after):
        return after.start - before.end, after.source_start - before.source_end

    rng = random.Random(1)
    for _ in range(100):
        samples = [
            (rng.randrange(200), rng.randrange(200), rng.randint(1, 20))
            for _ in range(rng.randint(1, 40))
        ]
        matches = sorted(
            {
                Match(start, start + size, source_start, source_start + size)
                for start, source_start, size in samples
            }
        )
        scores = {}
        for match in matches:
            predecessors = [prev for prev in scores if min(get_gaps(prev, match)) >= 0]
            scores[match] = match.columns + max(
                [
                    0,
                    *[
                        scores[prev] - 0.25 * sum(get_gaps(prev, match))
                        for prev in predecessors
                    ],
                ]
            )
        chains = chain_matches(matches, 0.25)
        assert sorted(match for chain in chains for match in chain) == matches
        assert all(
            min(get_gaps(*pair)) >= 0
            for chain in chains
            for pair in zip(chain, chain[1:])
        )
        total_gap = sum(sum(get_gaps(*pair)) for pair in zip(chains[0], chains[0][1:]))
        assert sum(match.columns for match in chains[0]) - 0.25 * total_gap == max(
            scores.values()
        )


def test_alignment_spans_edits_and_stops_at_unrelated_words():
    shared = list(range(100))
    words = (
        [-1] * 20
        + shared[:10]
        + [-2]
        + shared[11:40]
        + shared[42:70]
        + [-3, -4]
        + shared[70:]
        + [-5] * 20
    )
    aligner = Aligner(words, [-6] * 5 + shared + [-7] * 30, 0.8, 8)
    assert list(aligner.align([Match(35, 40, 20, 25), Match(70, 75, 57, 62)])) == [
        Match(20, 120, 5, 105, 5)
    ]


def test_long_single_word_run_is_aligned_in_few_steps(monkeypatch):
    widths, wavefronts = [], chaining._wavefronts

    def spy_wavefronts(*args):
        for front in wavefronts(*args):
            widths.append(len(front))
            yield front

    monkeypatch.setattr(chaining, "_wavefronts", spy_wavefronts)
    aligner = Aligner([7] * 100 + [1] + [7] * 200, [7] * 600, 0.8, 8)
    assert aligner.around(Match(0, 4, 0, 4), 50, 4) == Match(0, 301, 0, 300, 1)
    assert sum(widths) < 500


def test_runs_below_min_passage_length_are_not_aligned_at_every_offset(monkeypatch):
    calls, wavefronts = [], chaining._wavefronts
    monkeypatch.setattr(
        chaining, "_wavefronts", lambda *args: calls.append(args) or wavefronts(*args)
    )
    words = np.array([7] * 35 + [8] * 35, np.uint32)
    source = np.array([8] * 200 + [7] * 200, np.uint32)
    region = {
        "start": 0,
        "source_start": 0,
        "words": words.tobytes(),
        "source": source.tobytes(),
    }
    region |= {"places": list(range(67)), "source_places": list(range(397))}
    assert (
        passages._find_new_passages(region, set(), 4, passages.PassageSearchConfig())
        == []
    )
    assert len(calls) < 100


def test_pruned_matches_do_not_extend_to_passages(monkeypatch):
    rng, pruned_count = random.Random(8), 0
    for _ in range(30):
        phrases = [rng.choices(range(4), k=rng.choice([1, 1, 2, 9])) for _ in range(16)]
        runs = [(phrase * 45)[: rng.choice([1, 3, 12, 30, 45])] for phrase in phrases]
        words, source = sum(runs[:8], []), sum(runs[8:], [])
        positions = product(range(len(words) - 3), range(len(source) - 3))
        matches = [
            Match(i, i + 4, j, j + 4)
            for i, j in positions
            if words[i : i + 4] == source[j : j + 4]
        ]
        matches, aligner = rng.sample(matches, min(len(matches), 12)), Aligner(
            words, source, 0.8, 8
        )
        too_short, unalignable = crowds.find_prunable_matches(
            np.array(words), np.array(source), matches, 0.8, 8, 50, 4
        )
        extended = {match: next(aligner.align([match])) for match in matches}
        assert all(
            extended[match].end - extended[match].start < 50 for match in too_short
        )
        assert not any(aligner.around(match, 50, 4) for match in unalignable)
        monkeypatch.setattr(aligner, "_may_gain", lambda *_: True)
        assert extended == {match: next(aligner.align([match])) for match in matches}
        pruned_count += len(too_short & unalignable)
    assert pruned_count > 100


def test_only_final_passages_remain_on_disk(spark):
    def get_parquet_bytes():
        return sum(
            file.stat().st_size
            for file in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet")
        )

    texts = [" ".join(f"{n % 20}.{i}" for i in range(2000)) for n in range(40)]
    bytes_before = get_parquet_bytes()
    assert find_repeated_passages(create_documents_df(spark, texts)).count() == 20
    assert get_parquet_bytes() - bytes_before < sum(map(len, texts)) / 10


def test_finds_injected_passages_without_false_positives(spark):
    exact = generate_words(100, 50)
    fuzzy = generate_words(101, 200)
    fragmented = generate_words(102, 52)
    short = generate_words(103, 45)
    edited = [
        f"edit{i}" if i % 23 == 11 else word for i, word in enumerate(fuzzy) if i != 100
    ]
    snippets = [
        *[fragmented[:45], fragmented[7:], fragmented, fragmented],
        *[exact, exact, exact + generate_words(104, 300) + exact],
        *[fuzzy, edited],
        *[short, short, [], []],
        *[generate_words(105, 7) * 30, generate_words(105, 7) * 30],
        fuzzy[100:] + generate_words(106, 40) + fuzzy[:100],
    ]
    texts = {
        n: [
            *generate_words(n, 30 + n),
            f"<{n}",
            *snippet,
            f"{n}>",
            *generate_words(n + 50, 40),
        ]
        for n, snippet in enumerate(snippets)
    }
    actual = collect_records(
        find_repeated_passages(
            create_documents_df(spark, map(" ".join, texts.values()))
        ),
        "doc_id",
        "start",
    )

    assert_finds_every_exact_repeat(texts, actual)
    pairs = {(row["doc_id"], row["source_doc_id"]) for row in actual}
    assert pairs == {(3, 2), (5, 4), (6, 4), (8, 7), (14, 13), (15, 7)}
    assert [
        (row["start"], row["end"], row["edits"]) for row in actual if row["doc_id"] == 8
    ] == [(39, 238, 10)]
    for row in actual:
        passage = texts[row["doc_id"]][row["start"] : row["end"]]
        source = texts[row["source_doc_id"]][row["source_start"] : row["source_end"]]
        assert (
            len(passage) >= 50
            and edit_distance(passage, source) <= row["edits"]
            and row["identity"] >= 0.8
        )


@pytest.mark.parametrize("quotes", [1, 150])
def test_finds_source_of_edited_copy_despite_fragments_in_earlier_documents(
    spark, as_if_large, quotes
):
    passage = generate_words(102, 52)
    edited = replace_words(passage, {17, 34})
    texts = make_texts_with_passages(
        [passage[:45], passage[7:]] * quotes
        + [passage, edited, replace_words(passage, {15, 36}, "other")]
    )
    source_id = 2 * quotes
    edits = edit_distance(edited, passage)
    expected = [
        (source_id + n, source_id, 20, 72, 20, 72, edits, 1 - edits / 52)
        for n in (1, 2)
    ]
    assert [tuple(row.values()) for row in verified_passages(spark, texts)] == expected


def test_finds_short_passages_down_to_min_identity(spark):
    rng, snippets = random.Random(3), []
    cases = product(
        [50, 60, 75, 100], [80, 86, 90, 95], ["even", "scattered", "mixed"], range(5)
    )
    for case_id, (length, identity_pct, spacing, _) in enumerate(cases):
        passage, edits = (
            generate_words(1000 + case_id, length),
            length * (100 - identity_pct) // 100,
        )
        positions = rng.sample(range(4, length - 4), edits)
        if spacing == "even":
            positions = [(2 * i + 1) * length // (2 * edits) for i in range(edits)]
        source = replace_words(passage, positions)
        if spacing == "mixed":
            for position in sorted(positions, reverse=True):
                source[position : position + 1] = rng.choice(
                    [[], ["edit"], ["edit", passage[position]]]
                )
        assert edit_distance(passage, source) <= edits
        snippets += [source, passage]
    actual = verified_passages(spark, make_texts_with_passages(snippets))
    assert {(row["doc_id"], row["source_doc_id"]) for row in actual} == {
        (n + 1, n) for n in range(0, len(snippets), 2)
    }


def test_passage_in_many_documents_yields_one_row_per_duplicate(spark, as_if_large):
    texts = [
        " ".join([*generate_words(n, 20), f"<{n}", *generate_words(-1, 60), f"{n}>"])
        for n in range(400)
    ]
    actual = collect_records(
        find_repeated_passages(create_documents_df(spark, texts)), "doc_id"
    )
    assert [tuple(row.values()) for row in actual] == [
        (n, 0, 21, 81, 21, 81, 0, 1.0) for n in range(1, 400)
    ]


def test_low_complexity_texts_are_covered_by_few_passages(spark):
    rng, texts = random.Random(5), {}
    for doc_id in range(60):
        phrases = [rng.choices("abc", k=rng.choice([1, 1, 2, 3])) for _ in range(4)]
        texts[doc_id] = [
            word
            for phrase in phrases
            for word in (phrase * 400)[: rng.choice([20, 45, 50, 70, 400])]
        ]
    actual = collect_records(
        find_repeated_passages(
            create_documents_df(spark, map(" ".join, texts.values()))
        )
    )
    assert_finds_every_exact_repeat(texts, actual)
    assert len(actual) < sum(map(len, texts.values())) / 15


def test_finds_every_exact_repeat_in_sample_corpus(spark):
    texts = {
        row["doc_id"]: split_on_whitespace(row["text"])
        for row in read_rows(data_dir("sf0.01"), "documents")
    }
    assert_finds_every_exact_repeat(
        texts, collect_records(shared_passages(spark, data_dir("sf0.01")))
    )


def test_finds_and_removes_passages_in_edge_case_documents(odd_docs):
    repeats = materialize(find_repeated_passages(odd_docs))
    assert [tuple(row) for row in repeats.collect()] == [(18, 1, 0, 67, 0, 67, 0, 1.0)]
    expected = [
        (18, "", "aa", "web", 0) if row[0] == 18 else row
        for row in make_edge_case_documents()
    ]
    remaining = check_passthrough_and_count_rows(remove_passages(odd_docs, repeats))
    assert sorted(remaining.elements(), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark, empty_table):
    assert shared_passages(spark, empty_table).collect() == []


def test_aligning_short_run_against_long_run_stops_early(monkeypatch):
    wavefronts = chaining._wavefronts

    def bounded_wavefronts(*args):
        for edits, front in enumerate(wavefronts(*args)):
            assert edits <= 11, "45 equal words pay for eleven edits at most"
            yield front

    monkeypatch.setattr(chaining, "_wavefronts", bounded_wavefronts)
    aligner = Aligner([*range(100, 400), *[7] * 45], [7] * 18_000, 0.8, 8)
    assert aligner.around(Match(300, 345, 0, 45), 50, 4) is None


def test_unalignable_offsets_in_long_run_are_pruned_in_bulk():
    words = np.array([7] * 18_000)
    source = np.array([*range(100, 400), *[7] * 45])
    words[8995:9000] = source[295:300]
    matches = [
        Match(start, start + 45, 300, 345)
        for start in [*range(0, 8000, 16), *range(9000, 17_000, 16)]
    ]
    too_short, unalignable = crowds.find_prunable_matches(
        words, source, matches, 0.8, 8, 50, 4
    )
    assert (
        set(matches) - too_short
        == set(matches) - unalignable
        == {Match(9000, 9045, 300, 345)}
    )


def test_aligning_repeated_lines_below_min_identity_stops_early(monkeypatch):
    wavefronts = chaining._wavefronts

    def bounded_wavefronts(*args):
        for edits, front in enumerate(wavefronts(*args)):
            assert edits <= 60, "one edit in four is never made up for"
            yield front

    monkeypatch.setattr(chaining, "_wavefronts", bounded_wavefronts)
    line = list(range(32))
    words = line * 150
    source = [99 if i in {4, 7, 12, 15, 20, 23, 28, 31} else i for i in line] * 150
    matches = [Match(start, start + 4, 64, 68) for start in range(0, len(words), 32)]
    assert Aligner(words, source, 0.8, 8).around(matches[5], 50, 4) is None
    assert crowds.find_prunable_matches(
        np.array(words), np.array(source), matches, 0.8, 8, 50, 4
    )[1] == set(matches)


def test_distant_matching_words_compensate_for_many_edits():
    words = list(range(1000))
    source = [5000 + i if i < 800 and i % 8 in (4, 7) else i for i in words]
    matches = [Match(start, start + 4, start, start + 4) for start in range(0, 80, 8)]
    assert Aligner(words, source, 0.8, 8).around(matches[0], 50, 4) == Match(
        0, 1000, 0, 1000, 200
    )
    reversed_aligner = Aligner(words[::-1], source[::-1], 0.8, 8)
    assert reversed_aligner.around(Match(996, 1000, 996, 1000), 50, 4) == Match(
        0, 1000, 0, 1000, 200
    )
    assert not crowds.find_prunable_matches(
        np.array(words), np.array(source), matches, 0.8, 8, 50, 4
    )[1]


def test_early_stopping_matches_exhaustive_endpoint_search(monkeypatch):
    rng, aligned_count = random.Random(11), 0
    monkeypatch.setattr(crowds, "LONG_SEARCH_EDITS", 0)
    for _ in range(60):
        line = rng.choices(range(25), k=30)
        edited = list(line)
        for position in sorted(
            rng.sample(range(4, 30), rng.randint(5, 9)), reverse=True
        ):
            edited[position : position + 1] = rng.choice(
                [[], [99], [99, line[position]]]
            )
        words, source, match = (
            line * 6,
            edited * 6,
            Match(60, 64, len(edited), len(edited) + 4),
        )
        aligner = Aligner(words, source, 0.8, 8)
        monkeypatch.setattr(chaining, "LONG_SEARCH_EDITS", len(words) + len(source))
        left_ends = sum(
            aligner._ends(words[::-1], source[::-1], 120, 5 * len(edited), 4, 20), []
        )
        right_ends = sum(
            aligner._ends(words, source, match.end, match.source_end, 4, 20), []
        )
        spans = (
            Match(
                60 - left[0],
                64 + right[0],
                len(edited) - left[1],
                match.source_end + right[1],
                left[2] + right[2],
            )
            for left, right in product(left_ends, right_ends)
        )
        valid = [
            span
            for span in spans
            if span.end - span.start >= 50 and 5 * span.edits <= span.columns
        ]
        best = max(
            valid,
            key=lambda span: (span.columns - 2 * span.edits, span.columns),
            default=None,
        )
        monkeypatch.setattr(chaining, "LONG_SEARCH_EDITS", 0)
        assert aligner.around(match, 50, 4) == best
        assert not (
            best
            and crowds.find_prunable_matches(
                np.array(words), np.array(source), [match] * 8, 0.8, 8, 50, 4
            )[1]
        )
        aligned_count += best is not None
    assert 10 < aligned_count < 50


def test_batched_seeds_match_per_document_seeds():
    config = passages.PassageSearchConfig()
    texts = [
        " ".join(words).encode()
        for n in range(70)
        for words in (generate_words(n, n), generate_words(n, n % 20) * 9)
    ]
    expected = [
        (kmers.view(np.int64)[position], doc_id, position, length)
        for (doc_id, text), length in product(enumerate(texts), (5, 34))
        if len(kmers := hash_shingles(hash_words(text), length)) >= config.window
        for position in passages._minimizers(kmers, config)
    ]
    batches = passages._generate_seeds(
        config, [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    assert sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ) == sorted(expected)


def test_anchor_packing_round_trips_with_extreme_ids():
    rng = np.random.default_rng(2)
    ids = np.array([-(2**63), -1, 0, 1, 2**40, 2**63 - 1])
    columns = [
        *rng.choice(ids, (2, 500)),
        *rng.integers(0, 2**31, (2, 500)),
        rng.integers(0, 8, 500),
    ]
    batch = candidates._make_column_batch(candidates.ANCHOR_DTYPE, *columns)
    packed = pa.Table.from_batches(
        2 * list(candidates._pack_buckets([batch], candidates.ANCHOR_DTYPE, 3))
    ).sort_by("bucket")
    buckets = candidates._unpack_buckets(packed.to_batches(), candidates.ANCHOR_DTYPE)
    assert sorted(row for bucket in buckets for row in zip(*bucket.values())) == sorted(
        2 * list(zip(*columns))
    )


def test_full_word_hashes_are_not_fetched_for_short_shared_phrase(spark, monkeypatch):
    region_counts = {}
    with_both_texts = passages._with_both_texts

    def spy_with_both_texts(regions, words, width=passages.WORD_BYTES):
        region_counts[width] = regions.count()
        return with_both_texts(regions, words, width)

    monkeypatch.setattr(passages, "_with_both_texts", spy_with_both_texts)
    phrase = [f"p{i}" for i in range(12)]
    passage = [f"w{i}" for i in range(54)]
    actual = verified_passages(
        spark,
        make_texts_with_passages(
            [passage, replace_words(passage, range(4, 54, 5)), *[phrase] * 5]
        ),
    )
    assert [(row["doc_id"], row["source_doc_id"]) for row in actual] == [(1, 0)]
    assert region_counts == {passages.SKETCH_BYTES: 11, passages.WORD_BYTES: 1}
