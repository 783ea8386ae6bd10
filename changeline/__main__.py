"""Command-line entry points, for ``spark-submit`` or ``python -m changeline``.

Examples::

    python -m changeline rollup --source /data/landing --target /data/rollup --day 20260303
    python -m changeline land --messages /data/topic --table /data/landing --checkpoint /ckpt/landing
    python -m changeline land --kafka broker:9092 --topic changes --table /data/landing --checkpoint /ckpt/landing
    python -m changeline relay --lines /data/feed_lines --runs /data/feed_runs --store /data/relay
    python -m changeline salary --files a.csv b.csv --staging /data/staff --summary /data/salary
    python -m changeline archive --responses /data/api_responses --destination /data/archive
"""

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="changeline")
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("rollup", help="roll one processing day up and overwrite that day of the target")
    r.add_argument("--source", required=True, help="landing table: catalog name or Parquet path")
    r.add_argument("--target", required=True, help="rollup table path")
    r.add_argument("--day", required=True, help="processing day, yyyyMMdd")

    b = sub.add_parser("backfill", help="rebuild every landed day of the rollup target")
    b.add_argument("--source", required=True)
    b.add_argument("--target", required=True)

    land = sub.add_parser("land", help="land the change topic as day-partitioned Parquet (streaming)")
    src = land.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--messages", help="folder receiving captured message files")
    land.add_argument("--topic", help="Kafka topic (with --kafka)")
    land.add_argument("--table", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--once", action="store_true", help="process what is available, then stop")

    rel = sub.add_parser("relay", help="relay captured feed lines through the freshness gate")
    rel.add_argument("--lines", required=True, help="Parquet feed lines (feed_id, conn_id, seq, line)")
    rel.add_argument("--runs", required=True, help="Parquet feed runs (feed_id, started_at, topic)")
    rel.add_argument("--store", required=True, help="folder for the relay's state, payload outcomes and message files")
    rel.add_argument("--topic", help="topic name; by default each feed's own")
    rel.add_argument("--kafka", help="bootstrap servers; without them messages are written as files")
    rel.add_argument("--topic-partitions", type=int, help="partitions of the topic, to keep each feed in one of them")
    rel.add_argument("--checkpoint", help="follow the lines folder as a stream, with this checkpoint")
    rel.add_argument("--lookback", type=int, default=60, help="initial look-back in seconds")
    rel.add_argument("--strict", action="store_true")

    sal = sub.add_parser("salary", help="load staff CSV files and sum salaries")
    sal.add_argument("--files", nargs="+", required=True)
    sal.add_argument("--staging", required=True)
    sal.add_argument("--summary", required=True)
    sal.add_argument("--quarantine")
    sal.add_argument("--strict", action="store_true")

    arc = sub.add_parser("archive", help="archive 2xx response bodies as JSON Lines")
    arc.add_argument("--responses", required=True, help="Parquet responses table")
    arc.add_argument("--destination", required=True)
    arc.add_argument("--rejects")
    return p


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job in the current (or a new) Spark session."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"changeline-{args.job}").getOrCreate()
    if args.job == "rollup":
        from changeline.plans.rollup import daily_rollup

        daily_rollup(spark, args.source, args.target, args.day)
    elif args.job == "backfill":
        from changeline.plans.rollup import rollup_backfill

        rollup_backfill(spark, args.source, args.target)
    elif args.job == "land":
        from changeline.sources.messages import message_stream
        from changeline.streaming.landing import land_changes, land_topic

        trigger = {"availableNow": True} if args.once else None
        if args.kafka:
            query = land_topic(spark, args.kafka, args.topic, args.table, args.checkpoint, trigger)
        else:
            query = land_changes(spark, message_stream(spark, args.messages), args.table, args.checkpoint, trigger=trigger)
        query.awaitTermination()
    elif args.job == "relay":
        from changeline.plans.relay import relay_feed
        from changeline.streaming.relay import feed_line_stream, relay_to_topic

        settings = {
            "topic": args.topic, "lookback_seconds": args.lookback, "servers": args.kafka,
            "topic_partitions": args.topic_partitions, "strict": args.strict,
        }
        runs = spark.read.parquet(args.runs)
        if args.checkpoint:
            stream = feed_line_stream(spark, args.lines)
            relay_to_topic(spark, stream, runs, args.store, args.checkpoint, **settings).awaitTermination()
        else:
            relay_feed(spark, spark.read.parquet(args.lines), runs, args.store, **settings)
    elif args.job == "salary":
        from changeline.plans.staff import salary_summary_from_files

        salary_summary_from_files(spark, args.files, args.staging, args.summary, args.quarantine, args.strict)
    elif args.job == "archive":
        from changeline.plans.documents import archive_responses

        archive_responses(spark, spark.read.parquet(args.responses), args.destination, args.rejects)


if __name__ == "__main__":
    main()
