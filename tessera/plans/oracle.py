"""Reference SQL of the jobs whose result SQL can state, keyed by job name.

Each statement runs over the tables registered as views under their own names (for example in
DuckDB with ``read_parquet``) and returns the job's columns for its default arguments. Jobs whose
result depends on estimates, models, Unicode case rules or iteration counts have no entry.
"""

from __future__ import annotations

from tessera.plans import formats, graph, ratings, recommend, roster, weather
from tessera.streaming import jobs as streaming_jobs


def reference_sql() -> dict[str, str]:
    return {
        "rating_histogram": ratings.RATING_HISTOGRAM_SQL,
        "popular_items": ratings.POPULAR_ITEMS_SQL,
        "popular_items_titled": ratings.POPULAR_ITEMS_TITLED_SQL,
        "ratings_per_user": ratings.RATINGS_PER_USER_SQL,
        "item_rating_summary": ratings.ITEM_RATING_SUMMARY_SQL,
        "station_monthly_temperatures": weather.STATION_MONTHLY_TEMPERATURES_SQL,
        "top_rated_items": ratings.TOP_RATED_ITEMS_SQL,
        "ratings_by_occupation": ratings.RATINGS_BY_OCCUPATION_SQL,
        "ratings_by_genre": ratings.RATINGS_BY_GENRE_SQL,
        "latest_rating_per_pair": ratings.LATEST_RATING_PER_PAIR_SQL,
        "ratings_quarantine": ratings.RATINGS_QUARANTINE_SQL,
        "item_similarities": recommend.ITEM_SIMILARITIES_SQL,
        "item_similarities_titled": recommend.ITEM_SIMILARITIES_TITLED_SQL,
        "similarity_table_export": recommend.ITEM_SIMILARITIES_SQL,
        "similar_items": recommend.similar_items_sql(recommend.DEFAULT_ITEM),
        "similar_items_all": recommend.SIMILAR_ITEMS_ALL_SQL,
        "approx_similar_items": recommend.STRONG_PAIRS_SQL,
        "recommend_for_user": recommend.recommend_for_user_sql(recommend.DEFAULT_USER),
        "parse_cooccur_lines": graph.PARSED_LINES_SQL,
        "edge_list": graph.EDGE_LIST_SQL,
        "node_degree": graph.NODE_DEGREE_SQL,
        "literal_degree": graph.LITERAL_DEGREE_SQL,
        "most_connected": graph.MOST_CONNECTED_SQL,
        "least_connected": graph.LEAST_CONNECTED_SQL,
        "nodes_without_names": graph.NODES_WITHOUT_NAMES_SQL,
        "bfs_distances": graph.bfs_distances_sql(graph.DEFAULT_START),
        "distance_histogram": graph.DISTANCE_HISTOGRAM_SQL,
        "max_temperature": weather.MAX_TEMPERATURE_SQL,
        "min_temperature": weather.MIN_TEMPERATURE_SQL,
        "station_temperature_range": weather.STATION_TEMPERATURE_RANGE_SQL,
        "readings_quarantine": weather.READINGS_QUARANTINE_SQL,
        "readings_positional_parse": formats.READINGS_POSITIONAL_PARSE_SQL,
        "friends_by_age_truncated": roster.FRIENDS_BY_AGE_TRUNCATED_SQL,
        "friends_by_age_rounded": roster.FRIENDS_BY_AGE_ROUNDED_SQL,
        "mean_friends_by_age": roster.MEAN_FRIENDS_BY_AGE_SQL,
        "teenagers": roster.TEENAGERS_SQL.format(view="members"),
        "ascii_titles": formats.ASCII_TITLES_SQL,
        "ratings_text_roundtrip": formats.RATINGS_TEXT_ROUNDTRIP_SQL,
        "names_space_roundtrip": formats.NAMES_SQL,
        "members_header_csv": formats.MEMBERS_SQL,
        "streaming_rating_histogram": ratings.RATING_HISTOGRAM_SQL,
        "streaming_popular_items": ratings.POPULAR_ITEMS_SQL,
        "streaming_min_temperature": weather.MIN_TEMPERATURE_SQL,
        "streaming_node_degree": graph.NODE_DEGREE_SQL,
        "streaming_ratings_ingest": ratings.RATINGS_QUARANTINE_SQL,
        "streaming_latest_rating_upsert": ratings.LATEST_RATING_PER_PAIR_SQL,
        "streaming_item_counts_by_day": streaming_jobs.ITEM_COUNTS_BY_DAY_SQL,
    }
