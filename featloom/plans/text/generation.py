"""Next-word prediction and headline continuation using an n-gram model trained on the posts."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    to_date,
    try_divide,
    when,
)

from featloom.functions.numeric import sum_or_zero
from featloom.functions.text import words
from featloom.operators.joins import map_elements, measure
from featloom.operators.language_model import generate_continuations, top_next_words
from featloom.operators.ordering import with_running_totals, with_sort_blocks
from featloom.plans import job
from featloom.plans.text.corpora import ARTICLE, load_corpus, load_texts
from featloom.session import materialize
from featloom.sources.tables import load_table
from featloom.sources.text_files import read_lines, write_lines
from featloom.sources.workspace import Workspace

TRAFFIC_FROM = date(2015, 4, 1)


@job
def next_word_topk(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most likely next words for each one-word and two-word context in the posts."""
    return top_next_words(load_corpus(spark, data_dir, "short_posts"), k)


@job
def prediction_cache(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    coverage: float = 0.8,
    traffic_from: date = TRAFFIC_FROM,
) -> DataFrame:
    """Precompute next-word predictions for the most requested words and report the cache hit rate on later traffic.

    Each word followed by another counts as a request. The cache holds the fewest words that cover the fraction
    ``coverage`` of requests before ``traffic_from``, and is published as the ``prediction_cache`` table.
    """
    workspace = Workspace(spark, work_dir)
    is_history = to_date("posted_at") < traffic_from
    word_list = words(col("text"))
    posts = load_texts(spark, data_dir, "short_posts").select(
        is_history.alias("is_history"), word_list.alias("words")
    )
    tokens = posts.select(
        "*", posexplode_outer("words").alias("place", "follower")
    ).filter(col("place") > 0)
    bigram_counts = tokens.groupBy(
        get("words", col("place") - 1).alias("context"), "follower"
    ).agg(
        count_if("is_history").alias("history"),
        count_if(~col("is_history")).alias("later"),
    )
    contexts = bigram_counts.groupBy("context").agg(
        F.sum("history").alias("history_requests"),
        F.sum("later").alias("later_requests"),
        F.min(struct(-col("history"), "follower"))["follower"].alias("next_word"),
    )
    contexts = materialize(contexts)
    requests = col("history_requests")
    total_requests = contexts.agg(sum_or_zero(requests)).first()[0]

    order_by = [requests.desc(), "context"]
    running_total_cols = {"contexts_ahead": lit(1), "requests_ahead": requests}
    is_cached = col("requests_ahead") < math.ceil(
        Fraction(str(coverage)) * total_requests
    )
    ranked = with_running_totals(
        with_sort_blocks(contexts, order_by), [], order_by, running_total_cols
    ).select(
        "context",
        requests,
        "later_requests",
        when(requests > 0, col("contexts_ahead") + 1).alias("rank_no"),
        when(
            requests > 0, (col("requests_ahead") + requests) / max(total_requests, 1)
        ).alias("cumulative_share"),
        is_cached.alias("cached"),
        when(is_cached, col("next_word")).alias("next_word"),
    )
    ranked = materialize(ranked)
    workspace.table("prediction_cache").write(
        ranked.filter("cached").select("context", "next_word")
    )
    cache_hits = sum_or_zero(when(col("cached"), col("later_requests")))
    summary = ranked.agg(
        count("*").alias("distinct_inputs"),
        count_if("cached").alias("cache_size"),
        (sum_or_zero("later_requests") - cache_hits).alias("on_demand_requests"),
        try_divide(cache_hits, F.sum("later_requests")).alias("hit_rate"),
    ).first()
    workspace.report("cache", [summary.asDict()])
    return ranked.withColumn("hit_rate", lit(summary.hit_rate).cast("double"))


@job
def continue_texts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on a plain-text export of the posts and extend each headline by 100 words using greedy decoding."""
    posts = load_texts(spark, data_dir, "short_posts")
    path = (
        Workspace(spark, work_dir)
        .export("corpus")
        .publish(lambda folder: write_lines(posts, "text", folder))
    )
    return continue_headlines(
        load_table(spark, data_dir, "news_articles"), read_lines(spark, path), choices=1
    )


@job
def continue_texts_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each headline by 100 words using top-3 sampling, which is less repetitive than greedy decoding."""
    posts = load_texts(spark, data_dir, "short_posts")
    return continue_headlines(
        load_table(spark, data_dir, "news_articles"), posts, choices=3
    )


def continue_headlines(
    articles: DataFrame, lines: DataFrame, choices: int, steps: int = 100
) -> DataFrame:
    """Extend each headline by sampling from the top ``choices`` next words.

    Out-of-vocabulary words (those absent from the ``text`` column of ``lines``) are first dropped from the headline.
    """
    corpus = lines.select(words(col("text")).alias("words"))
    vocab = measure(
        corpus.select(explode_outer("words").alias("word"))
        .distinct()
        .withColumn("known", col("word"))
    )
    headlines = articles.select(ARTICLE, words(col("headline")).alias("headline"))
    prompts = map_elements(
        headlines,
        ARTICLE,
        "headline",
        vocab,
        on="word",
        value=col("known"),
        output="words",
    )
    generated = generate_continuations(
        prompts, ARTICLE, top_next_words(corpus, choices), steps
    )
    return generated.select(
        ARTICLE,
        array_join("added", " ").alias("continuation"),
        size("added").alias("n_added"),
    )
