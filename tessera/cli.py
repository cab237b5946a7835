"""Command line: run one job over a folder of Parquet tables.

    python -m tessera <job> --tables DIR [--<argument> VALUE ...] [--show N | --write PATH | --explain]

Every optional argument of the job's ``*_job`` function is a flag (``item_id`` is ``--item-id``).
The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import typing

from tessera.plans import connections, evaluation, factorization, formats, graph, neighbours, ratings, recommend, refresh, roster, splits, summaries, text, weather
from tessera.streaming import deliveries
from tessera.streaming import jobs as streaming

JOBS = {
    "approx_distinct_raters_per_item": ratings.approx_distinct_raters_per_item_job,
    "approx_distinct_words": text.approx_distinct_words_job,
    "approx_popular_items": ratings.approx_popular_items_job,
    "approx_rating_quantiles_per_item": ratings.approx_rating_quantiles_per_item_job,
    "approx_similar_items": recommend.strong_pairs_job,
    "approx_station_temperature_quantiles": weather.approx_station_temperature_quantiles_job,
    "approx_top_words": text.approx_top_words_job,
    "ascii_titles": formats.ascii_titles_job,
    "because_you_rated": neighbours.because_you_rated_job,
    "bfs_distances": graph.bfs_distances_job,
    "bfs_progress": graph.bfs_progress_job,
    "chapter_keywords": text.chapter_keywords_job,
    "connected_components": graph.connected_components_job,
    "degrees_of_separation": graph.degrees_of_separation_job,
    "distance_histogram": graph.distance_histogram_job,
    "edge_list": graph.edge_list_job,
    "factorization_fold_rmse": factorization.factorization_fold_rmse_job,
    "factorization_recommendations": factorization.factorization_recommendations_job,
    "friends_by_age_rounded": roster.friends_by_age_rounded_job,
    "friends_by_age_truncated": roster.friends_by_age_truncated_job,
    "holdout_per_user": splits.holdout_per_user_job,
    "holdout_rating_predictions": factorization.holdout_rating_predictions_job,
    "item_mean_baseline_rmse": evaluation.item_mean_baseline_rmse_job,
    "item_rating_summary": ratings.item_rating_summary_job,
    "item_similarities": recommend.item_similarities_job,
    "item_similarities_titled": recommend.item_similarities_titled_job,
    "item_summary_for_period": summaries.item_summary_for_period_job,
    "kfold_item_knn_rmse": evaluation.kfold_item_knn_rmse_job,
    "kfold_split": splits.kfold_split_job,
    "latest_rating_per_pair": ratings.latest_rating_per_pair_job,
    "least_connected": graph.least_connected_job,
    "literal_degree": graph.literal_degree_job,
    "mean_friends_by_age": roster.mean_friends_by_age_job,
    "members_header_csv": formats.members_header_csv_job,
    "max_temperature": weather.max_temperature_job,
    "min_temperature": weather.min_temperature_job,
    "most_connected": graph.most_connected_job,
    "names_space_roundtrip": formats.names_space_roundtrip_job,
    "node_degree": graph.node_degree_job,
    "node_influence": connections.node_influence_job,
    "nodes_without_names": graph.nodes_without_names_job,
    "parse_cooccur_lines": graph.parse_cooccur_lines_job,
    "popular_items": ratings.popular_items_job,
    "popular_items_titled": ratings.popular_items_titled_job,
    "rating_delivery_import": deliveries.rating_delivery_import_job,
    "rating_histogram": ratings.rating_histogram_job,
    "ratings_by_genre": ratings.ratings_by_genre_job,
    "ratings_by_occupation": ratings.ratings_by_occupation_job,
    "ratings_per_user": ratings.ratings_per_user_job,
    "ratings_quarantine": ratings.ratings_quarantine_job,
    "ratings_text_roundtrip": formats.ratings_text_roundtrip_job,
    "readings_positional_parse": formats.readings_positional_parse_job,
    "readings_quarantine": weather.readings_quarantine_job,
    "recommend_for_user": recommend.recommend_for_user_job,
    "routes_to_target": connections.routes_to_target_job,
    "similar_items": recommend.similar_items_job,
    "similar_items_all": recommend.similar_items_all_job,
    "similar_items_by_title": recommend.similar_items_by_title_job,
    "similarity_refresh": refresh.similarity_refresh_job,
    "similarity_table_export": recommend.similarity_table_export_job,
    "station_monthly_temperatures": weather.station_monthly_temperatures_job,
    "station_temperature_range": weather.station_temperature_range_job,
    "streaming_item_counts_by_day": streaming.streaming_item_counts_by_day_job,
    "streaming_latest_rating_upsert": streaming.streaming_latest_rating_upsert_job,
    "streaming_min_temperature": streaming.streaming_min_temperature_job,
    "streaming_node_degree": streaming.streaming_node_degree_job,
    "streaming_popular_items": streaming.streaming_popular_items_job,
    "streaming_rating_histogram": streaming.streaming_rating_histogram_job,
    "streaming_ratings_ingest": streaming.streaming_ratings_ingest_job,
    "streaming_word_counts": streaming.streaming_word_counts_job,
    "teenagers": roster.teenagers_job,
    "text_rating_histogram": ratings.text_rating_histogram_job,
    "titles_latin1_roundtrip": formats.titles_latin1_roundtrip_job,
    "top_rated_items": ratings.top_rated_items_job,
    "top_words": text.top_words_job,
    "word_counts": text.word_counts_job,
}


def _scalar_type(annotation):
    """int, float or str from an annotation such as ``int``, ``int | None`` or ``"float"``."""
    if isinstance(annotation, str):
        for name, typ in (("int", int), ("float", float)):
            if annotation.split("|")[0].strip() == name:
                return typ
        return str
    for arg in typing.get_args(annotation) or (annotation,):
        if arg in (int, float, str):
            return arg
    return str


def build_parser(name: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=f"tessera.cli {name}", description=(JOBS[name].__doc__ or "").strip())
    parser.add_argument("--tables", required=True, help="folder with <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", default=None, help="write the result as Parquet here instead of printing")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of rows")
    params = list(inspect.signature(JOBS[name]).parameters.values())[2:]
    for p in params:
        parser.add_argument(
            "--" + p.name.replace("_", "-"), dest=p.name, type=_scalar_type(p.annotation),
            default=p.default if p.default is not inspect.Parameter.empty else None,
            required=p.default is inspect.Parameter.empty,
        )
    return parser


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in JOBS:
        print("usage: python -m tessera.cli <job> --tables DIR [options]\njobs: " + ", ".join(sorted(JOBS)))
        return 2
    name = argv.pop(0)
    args = vars(build_parser(name).parse_args(argv))
    tables_dir, show, write, explain = args.pop("tables"), args.pop("show"), args.pop("write"), args.pop("explain")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tessera-{name}").getOrCreate()
    result = JOBS[name](spark, tables_dir, **args)
    if explain:
        result.explain("formatted")
    elif write:
        result.write.mode("errorifexists").parquet(write)
    else:
        result.show(show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
