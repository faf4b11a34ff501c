"""Command line: run the full load, or any job, against folders of your own.

    python -m cinecrate etl --pages DIR --metadata CSV --ratings CSV --out DIR
    python -m cinecrate job NAME --tables DIR --out DIR [--format parquet]
    python -m cinecrate list

``--tables`` names a folder holding wiki_movies.parquet, movies_metadata.parquet
and ratings.parquet. A job's result is written to ``--out`` (the folder must not
exist yet).
"""

from __future__ import annotations

import argparse
import sys

from cinecrate.plans import loads, metadata, movies, ratings, streams, wiki

JOBS = {
    "clean_wiki": wiki.clean_wiki, "wiki_valid_pages": wiki.valid_pages,
    "wiki_parse_failures": wiki.wiki_parse_failures, "wiki_key_inventory": wiki.wiki_key_inventory,
    "wiki_value_types": wiki.wiki_value_types, "wiki_alt_titles": wiki.wiki_alt_titles,
    "wiki_merge_aliases": wiki.wiki_merge_aliases, "wiki_sparse_columns": wiki.wiki_sparse_columns,
    "wiki_cast_members": wiki.wiki_cast_members, "wiki_near_duplicates": wiki.wiki_near_duplicates,
    "wiki_stage_counts": wiki.wiki_stage_counts, "wiki_head": wiki.wiki_head,
    "wiki_language_counts": wiki.wiki_language_counts, "wiki_alias_conflicts": wiki.wiki_alias_conflicts,
    "parse_box_office": wiki.parse_box_office, "parse_budget": wiki.parse_budget,
    "parse_release_date": wiki.parse_release_date, "parse_running_time": wiki.parse_running_time,
    "money_form_coverage": wiki.money_form_coverage, "money_unmatched": wiki.money_unmatched,
    "release_date_form_coverage": wiki.release_date_form_coverage,
    "running_time_unmatched": wiki.running_time_unmatched,
    "clean_metadata": metadata.clean_metadata, "metadata_adult_domain": metadata.metadata_adult_domain,
    "metadata_flag_counts": metadata.metadata_flag_counts, "metadata_bad_rows": metadata.metadata_bad_rows,
    "metadata_null_profile": metadata.metadata_null_profile,
    "metadata_constant_columns": metadata.metadata_constant_columns,
    "metadata_duplicate_ids": metadata.metadata_duplicate_ids,
    "metadata_missing_titles": metadata.metadata_missing_titles, "metadata_sample": metadata.metadata_sample,
    "metadata_unknown_zeros": metadata.metadata_unknown_zeros,
    "describe_popularity": metadata.describe_popularity,
    "build_movies": movies.build_movies, "build_movies_without_outliers": movies.build_movies_without_outliers,
    "movies_with_ratings": movies.movies_with_ratings, "title_mismatches": movies.title_mismatches,
    "compare_runtime_sources": movies.compare_runtime_sources,
    "compare_money_sources": movies.compare_money_sources,
    "release_date_outliers": movies.release_date_outliers,
    "reconcile_zero_fallback": movies.reconcile_zero_fallback,
    "page_metadata_match": movies.page_metadata_match, "unrated_films": movies.unrated_films,
    "orphan_ratings": movies.orphan_ratings, "votes_vs_ratings": movies.votes_vs_ratings,
    "ratings_before_release": movies.ratings_before_release,
    "typed_ratings": ratings.typed_ratings, "film_rating_counts": ratings.film_rating_counts,
    "ratings_describe": ratings.ratings_describe, "rating_histogram": ratings.rating_histogram,
    "rating_value_counts": ratings.rating_value_counts, "ratings_dedupe": ratings.ratings_dedupe,
    "ratings_quarantine": ratings.ratings_quarantine, "current_ratings": ratings.current_ratings,
    "user_activity": ratings.user_activity, "film_rating_summary": ratings.film_rating_summary,
    "top_films_by_ratings": ratings.top_films_by_ratings, "ratings_per_year": ratings.ratings_per_year,
    "rating_scale_by_year": ratings.rating_scale_by_year,
    "late_rating_arrivals": ratings.late_rating_arrivals,
    "approx_median_rating": ratings.approx_median_rating,
    "merge_current_ratings": ratings.merge_current_ratings,
    "wiki_non_string_values": wiki.wiki_non_string_values,
    "genre_ratings": movies.genre_ratings, "distributor_results": movies.distributor_results,
    "approx_distinct_raters": ratings.approx_distinct_raters,
    "create_movies_table": loads.create_movies_table, "load_ratings": loads.load_ratings_table,
    "write_ratings_by_year": loads.write_ratings_by_year,
    "ratings_stream_load": streams.ratings_stream_load, "rating_counts_stream": streams.rating_counts_stream,
    "daily_ratings_stream": streams.daily_ratings_stream,
}


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cinecrate")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="read the three raw inputs and load the tables")
    etl.add_argument("--pages", required=True)
    etl.add_argument("--metadata", required=True)
    etl.add_argument("--ratings", required=True)
    etl.add_argument("--out", required=True)
    etl.add_argument("--page-arrays", action="store_true", help="each page file is one JSON array, not JSON Lines")
    etl.add_argument("--format", default="parquet")
    etl.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="passed to the table writers")
    job = sub.add_parser("job", help="run one job over a folder of tables and write its result")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if spark is None:
        from cinecrate.session import build_session
        spark = build_session()
    if args.command == "etl":
        loads.run_etl(spark, args.pages, args.metadata, args.ratings, args.out, args.format,
                      page_arrays=args.page_arrays,
                      options=dict(o.split("=", 1) for o in args.option)).show(truncate=False)
    else:
        result = JOBS[args.name](spark, args.tables)
        result = movies.as_text_lists(result) if args.format == "csv" else result
        result.write.format(args.format).mode("errorifexists").save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
