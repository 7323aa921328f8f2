"""Jobs that export tables in the formats required by downstream consumers."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    from_json,
    posexplode,
    struct,
    to_json,
)

from reelrank import defaults
from reelrank.functions.catalog import genre_list
from reelrank.functions.ratings import is_valid_event, rejection_reason
from reelrank.functions.vectors import is_valid_vector
from reelrank.model import FactorModel, union_users_and_items, filter_valid_vectors
from reelrank.operators.serving import build_display_cards
from reelrank.runtime import run_concurrently
from reelrank.sources import wire
from reelrank.workspace import Workspace

log = logging.getLogger(__name__)


def catalog_lookup_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the movie and link JSON lookups used by pages, then read them back and return the display fields.

    Each line is a JSON object keyed by a single movie id, so the files can be merged in any order.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    movies = workspace.movies()
    links = (
        workspace.links()
        .where("imdb_id IS NOT NULL")
        .join(movies, "item_id", "left_semi")
    )

    def export_lookup(
        name: str, df: DataFrame, value: Column, value_type: str
    ) -> DataFrame:
        json_df = df.select(to_json(create_map(col("item_id").cast("string"), value)))
        lines = spark.read.text(workspace.export(f"lookups/{name}", json_df.write.text))
        entries = lines.select(explode(from_json("value", f"map<string,{value_type}>")))
        return entries.select(col("key").cast("bigint").alias("item_id"), "value")

    details = struct("title", genre_list(col("genres")).alias("genres"))
    titles, imdb_ids = run_concurrently(
        spark,
        lambda: export_lookup(
            "movies", movies, details, "struct<title:string,genres:array<string>>"
        ),
        lambda: export_lookup("links", links, col("imdb_id"), "string"),
    )
    cards = build_display_cards(
        titles.select("item_id", "value.*"), imdb_ids.toDF("item_id", "imdb_id")
    )
    return cards.select(
        "item_id", "title", "short_title", col("genres").alias("genre_list"), "imdb_key"
    )


def event_lines_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the logged events as text lines for the streaming job, and return each event's line.

    Files are range-partitioned by `event_id` rather than by user. Reading them in filename order preserves each
    user's event order, and highly active users do not skew file sizes.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    lines = workspace.events().select("event_id", wire.rating_line().alias("raw_line"))
    invalid = workspace.input("rating_events").where(~is_valid_event()).distinct()
    path, n_invalid = run_concurrently(
        spark,
        lambda: workspace.export(
            "event_lines", lines.orderBy("event_id").select("raw_line").write.text
        ),
        lambda: workspace.quarantine(
            "rating_events", invalid.withColumn("reason", rejection_reason())
        ).count(),
    )
    log.info(
        "wrote event lines to %s and set aside %d invalid submissions", path, n_invalid
    )
    return lines


def model_save_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run_tag: str = "imported",
    rank: int = defaults.RANK,
) -> DataFrame:
    """Validate the input factor tables, save them as a model, then reload it and return all its weights."""
    workspace = Workspace(spark, data_dir, out_dir, model_dir)
    users = workspace.input("user_factors")
    items = workspace.input("item_factors")
    model = FactorModel(
        filter_valid_vectors(users, rank), filter_valid_vectors(items, rank), rank
    )
    run_concurrently(
        spark,
        lambda: workspace.models.save(model, run_tag),
        lambda: workspace.quarantine(
            "vectors",
            union_users_and_items(users, items).where(
                ~is_valid_vector(col("features"), rank)
            ),
        ),
    )
    weights = (
        workspace.models.load(run_tag, rank)
        .vectors()
        .select("*", posexplode("features").alias("at", "weight"))
    )
    return weights.select("side", "entity_id", (col("at") + 1).alias("dim"), "weight")
