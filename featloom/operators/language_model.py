"""A count-based trigram language model with bigram backoff."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
)

from featloom.functions.randomness import seeded_choice
from featloom.operators.joins import (
    SizedTable,
    broadcast_limit,
    broadcast_or_salted_lookup,
    measure,
    salted_join,
    skewed_lookup,
)
from featloom.operators.ordering import top_k_per_group, with_position
from featloom.session import (
    materialize,
    parallelism,
    materialize_as_parquet,
    temporary_dir,
)

DRAW_RANGE = 2**31 - 1
# Plain arrays use far less memory than a broadcast join's hash table, so they get a higher broadcast limit.
ARRAY_ALLOWANCE = 4
MIN_TRANSITION_BYTES = 40
# Before each of these steps, check whether the reachable part of a large model is small enough to broadcast.
LOOK_AHEAD_STEPS = (0, 2, 8, 32)
# From this depth on, the lookahead also prunes the model, as long as each pass keeps at most this fraction of it.
PRUNING_STEP, PRUNED_SHARE = 3, 0.9

Draw = Callable[[Column], Column]


def top_next_words(lines: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent ``next_word`` values for each one- and two-word ``context`` in ``words``.

    ``n`` is the n-gram count and ``probability`` is its relative frequency among all words that follow the context.
    """
    tokens = lines.select(
        "words", posexplode_outer("words").alias("place", "next_word")
    ).filter(col("place") > 0)
    last, before = (get("words", col("place") - offset) for offset in (1, 2))
    contexts = explode(array(last, concat(before, lit(" "), last))).alias("context")
    ngrams = (
        tokens.select(contexts, "next_word").dropna().groupBy("context", "next_word")
    )
    counts = materialize(ngrams.agg(count("*").alias("n")))
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"))
    top_k = top_k_per_group(counts, ["context"], [desc("n"), "next_word"], k).join(
        totals, "context"
    )
    return top_k.select(
        "context",
        "rank_no",
        "next_word",
        "n",
        (col("n") / col("total")).alias("probability"),
    )


def generate_continuations(
    seeds: DataFrame, row_key: str, next_words: DataFrame, steps: int, seed: int = 42
) -> DataFrame:
    """Generate up to ``steps`` words that continue each seed's ``words``, returned in the ``added`` column.

    Each word is sampled uniformly from the context's ``next_words``, and generation stops if there are none.
    A small model is broadcast and traversed in a single stage. A large model stays partitioned and is joined once
    per step, until the part that is still reachable is small enough to broadcast. All strategies give the same output.
    If every context has only one next word, the continuation is computed once per distinct start state.
    """
    # Each next word is a transition with ID ``move``. A context's IDs are contiguous, so a state is (first ID, count).
    indexed = with_position(
        next_words.select("context", "rank_no", "next_word"),
        ["context", "rank_no"],
        "move",
    ).frame
    state = struct(F.min("move").alias("first"), F.max("rank_no").alias("options"))
    states = measure(
        indexed.groupBy(col("context").alias("_context")).agg(state.alias("_state"))
    )
    with_next_state = _with_state(
        indexed, substring_index("context", " ", -1), col("next_word"), states
    )
    transitions = measure(
        with_next_state.select("move", "next_word", "state"), allowance=ARRAY_ALLOWANCE
    )

    before, last = (try_element_at("words", lit(index)) for index in (-2, -1))
    starts = _with_state(seeds, before, last, states).select(row_key, "state")
    walk = _walk_broadcast_model if transitions.is_small else _walk_partitioned_model
    if not indexed.filter("rank_no > 1").isEmpty():
        return walk(
            starts,
            row_key,
            transitions.frame,
            steps,
            lambda step: seeded_choice(DRAW_RANGE, seed, row_key, step),
        )
    starts = materialize(starts.withColumn("_start", col("state.first")))
    distinct_starts = starts.select("_start", "state").dropna().distinct()
    repartitioned = distinct_starts.repartition(
        parallelism(seeds.sparkSession), "_start"
    )
    continuations = walk(
        repartitioned, "_start", transitions.frame, steps, lambda _: lit(0)
    )
    joined = broadcast_or_salted_lookup(
        starts, measure(continuations), "_start", row_key
    )
    return joined.select(row_key, coalesce("added", array()).alias("added"))


def take_moves(chosen: DataFrame, row_key: str, moves: DataFrame) -> DataFrame:
    """Join each sequence to its chosen transition on ``move``.

    The join key is skewed toward a few common transitions, so each is looked up once and hot keys are salted.
    """
    return salted_join(
        chosen, chosen.select("move").distinct().join(moves, "move"), "move", row_key
    )


def _with_state(
    df: DataFrame, before: Column, last: Column, states: SizedTable
) -> DataFrame:
    """Add the ``state`` of the two-word context, backing off to the last word; null if neither has transitions."""
    joined = skewed_lookup(
        df.withColumn("_context", concat(before, lit(" "), last)), states, "_context"
    )
    joined = joined.withColumnRenamed("_state", "state").withColumn("_context", last)
    with_backoff = skewed_lookup(
        joined if states.is_small else materialize(joined), states, "_context"
    )
    return with_backoff.withColumn("state", coalesce("state", "_state")).drop(
        "_context", "_state"
    )


def _walk_partitioned_model(
    starts: DataFrame, row_key: str, moves: DataFrame, steps: int, draw: Draw
) -> DataFrame:
    """Join the model once per step, writing only that step's words so that rows and query plans do not grow."""
    spark = starts.sparkSession
    temp_dir = temporary_dir(starts.sparkSession)
    moves = materialize_as_parquet(moves)
    cached_model = (
        moves.repartition(parallelism(spark), "move")
        .sortWithinPartitions("move")
        .persist()
    )
    sequences = starts = materialize(starts)
    suffixes = None
    try:
        for step in range(steps):
            if (
                step in LOOK_AHEAD_STEPS
                and (
                    reachable := _find_reachable_transitions(
                        sequences, moves, steps - step
                    )
                )
                is not None
            ):
                repartitioned = sequences.repartition(parallelism(spark), row_key)
                suffixes = _walk_broadcast_model(
                    repartitioned,
                    row_key,
                    reachable,
                    steps - step,
                    lambda i: draw(i + step),
                )
                break
            transition_id = col("state.first") + draw(lit(step)) % col("state.options")
            chosen = sequences.dropna(subset="state").select(
                row_key, transition_id.alias("move")
            )
            step_output = take_moves(chosen, row_key, cached_model)
            step_output.write.parquet(f"{temp_dir}/step={step}")
            sequences = spark.read.schema(step_output.schema).parquet(
                f"{temp_dir}/step={step}"
            )
    finally:
        cached_model.unpersist()
    if suffixes is not None and sequences is starts:
        return suffixes
    ordered_words = sort_array(collect_list(struct("step", "next_word")))["next_word"]
    result = starts.join(
        spark.read.parquet(temp_dir)
        .groupBy(row_key)
        .agg(ordered_words.alias("_begun")),
        row_key,
        "left",
    )
    added = coalesce("_begun", array())
    if suffixes is not None:
        result = result.join(suffixes, row_key, "left")
        added = concat(added, coalesce("added", array()))
    return result.select(row_key, added.alias("added"))


def _find_reachable_transitions(
    sequences: DataFrame, moves: DataFrame, steps: int
) -> DataFrame | None:
    """Return the transitions reachable within ``steps`` steps, or None if there are too many to broadcast.

    Frequent words tend to follow one another, so sequences soon cycle within a small part of even a very large model.
    The breadth-first search need not follow long chains to the end: transitions with no predecessor are pruned
    iteratively, and once the remainder is small, it is used as a superset of everything reachable in later steps.
    """
    spark = sequences.sparkSession
    temp_dir = temporary_dir(sequences.sparkSession)
    row_budget = ARRAY_ALLOWANCE * broadcast_limit(spark) // MIN_TRANSITION_BYTES
    frontier = sequences
    visited = moves.limit(0)
    is_shrinking = True
    for step in range(steps):
        if step >= PRUNING_STEP and is_shrinking:
            outgoing = measure(_get_outgoing_transitions(moves))
            is_shrinking = outgoing.rows <= PRUNED_SHARE * moves.count()
            moves = materialize_as_parquet(
                moves.join(outgoing.join_side, "move", "left_semi")
            )
            if (
                outgoing.rows <= row_budget
                and (
                    reachable := measure(
                        visited.union(moves).distinct(), ARRAY_ALLOWANCE
                    )
                ).is_small
            ):
                return reachable.frame
        unvisited = measure(
            _get_outgoing_transitions(frontier).join(visited, "move", "left_anti")
        )
        if (row_budget := row_budget - unvisited.rows) < 0:
            return None
        if not unvisited.rows:
            break
        moves.join(unvisited.join_side, "move", "left_semi").hint(
            "rebalance"
        ).write.parquet(f"{temp_dir}/step={step}")
        frontier = spark.read.schema(moves.schema).parquet(f"{temp_dir}/step={step}")
        visited = spark.read.schema(moves.schema).parquet(temp_dir).drop("step")
    reachable = measure(visited, allowance=ARRAY_ALLOWANCE)
    return reachable.frame if reachable.is_small else None


def _get_outgoing_transitions(rows: DataFrame) -> DataFrame:
    """Return the distinct transition IDs (``move``) available from any row's ``state``."""
    transition_ids = sequence(
        "state.first", col("state.first") + col("state.options") - 1
    )
    return (
        rows.select("state")
        .dropna()
        .distinct()
        .select(explode(transition_ids).alias("move"))
    )


def _walk_broadcast_model(
    starts: DataFrame, row_key: str, moves: DataFrame, steps: int, draw: Draw
) -> DataFrame:
    def to_state_matrix(states: pa.StructArray, ids: np.ndarray) -> np.ndarray:
        # A partial model has gaps in its transition IDs, but contains either all of a state's transitions or none.
        first, n_options = (field.fill_null(0).to_numpy() for field in states.flatten())
        return np.column_stack([np.searchsorted(ids, first), n_options])

    table = moves.toArrow().sort_by("move")
    sorted_ids = table["move"].to_numpy()
    arrays = (
        sorted_ids,
        table["next_word"].combine_chunks(),
        to_state_matrix(table["state"].combine_chunks(), sorted_ids),
    )
    broadcast_model = starts.sparkSession.sparkContext.broadcast(arrays)

    @arrow_udf("array<string>")
    def generate_words(start: pa.Array, draws: pa.Array) -> pa.Array:
        ids, words, next_states = broadcast_model.value
        states = to_state_matrix(start, ids)
        draw_matrix = draws.flatten().to_numpy().reshape(len(start), steps)
        paths = np.full((len(start), steps), -1)
        for step in range(steps):
            is_active = states[:, 1] > 0
            first, n_options = states[is_active].T
            paths[is_active, step] = first + draw_matrix[is_active, step] % n_options
            states[is_active] = next_states[paths[is_active, step]]
        offsets = np.concatenate([[0], np.cumsum(np.sum(paths >= 0, axis=1))])
        return pa.ListArray.from_arrays(offsets, words.take(paths[paths >= 0]))

    draws = transform(sequence(lit(0), lit(steps - 1)), draw)
    return starts.select(row_key, generate_words("state", draws).alias("added"))
