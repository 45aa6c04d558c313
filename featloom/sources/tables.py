"""Input table schemas and loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "daily_sales": (
        "sale_date STRING, date_block_num INT, shop_id BIGINT, item_id BIGINT, item_price DOUBLE, item_cnt_day DOUBLE"
    ),
    "catalog_items": "item_id BIGINT, item_name STRING, item_category_id BIGINT",
    "shops": "shop_id BIGINT, shop_name STRING",
    "item_categories": "item_category_id BIGINT, item_category_name STRING",
    "scoring_keys": "key_id BIGINT, shop_id BIGINT, item_id BIGINT",
    "access_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, approved INT, resource_id BIGINT, manager_id BIGINT, "
        "division INT, department INT, job_title INT, job_family INT"
    ),
    "station_readings": "station_id BIGINT, reading_date DATE, min_temp DOUBLE",
    "news_articles": (
        "article_id BIGINT, category STRING, text STRING, article_link STRING, headline STRING, is_sarcastic INT"
    ),
    "short_posts": (
        "line_id BIGINT, polarity STRING, post_id BIGINT, posted_at TIMESTAMP_NTZ, search_term STRING, "
        "user_name STRING, text STRING"
    ),
    "word_vectors": "word STRING, vector ARRAY<FLOAT>",
    "documents": "doc_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "image_files": "file_path STRING, height INT, width INT, channels INT, pixel_bytes BINARY",
    "pixel_rows": "row_id BIGINT, source_set STRING, label INT, pixels ARRAY<INT>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
