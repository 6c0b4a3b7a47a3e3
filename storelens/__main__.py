"""Command line: list reports, run one, or start the streaming pipeline.

    python -m storelens list
    python -m storelens run revenue_by_region --data /data/shop --out /data/out/rbr
    python -m storelens stream --bus /data/shop/bus_messages.parquet --root /data/streams

The same module works as a ``spark-submit`` entry point.  Reports are the
``run_<name>(spark, folder)`` functions of ``storelens.plans``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import storelens.plans


def reports() -> dict:
    """Every ``run_<name>`` function of the plans package, by name."""
    found = {}
    for info in pkgutil.iter_modules(storelens.plans.__path__):
        module = importlib.import_module(f"storelens.plans.{info.name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                found[attr[4:]] = fn
    return dict(sorted(found.items()))


def describe(name: str, fn) -> str:
    """First docstring line of the report (or of its entry point)."""
    module = importlib.import_module(fn.__module__)
    report = getattr(module, name, None)
    for source in (fn, report):
        if source is None:
            continue
        doc = getattr(source, "__doc__", None)
        if doc and doc.strip():
            return doc.strip().splitlines()[0]
    return ""


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="storelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder of <table>.parquet files")
    run.add_argument("--out", help="write the result here (Parquet) instead of showing it")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs, "
                                              "when the cluster names none")
    stream = sub.add_parser("stream", help="start the message pipeline and keep it running")
    stream.add_argument("--bus", required=True, help="landing folder or table of bus messages")
    stream.add_argument("--root", required=True, help="folder for stream tables and checkpoints")
    stream.add_argument("--trigger", default="1 minute")
    stream.add_argument("--dedup-horizon", default=None)
    stream.add_argument("--checkpoint-dir", help="shared folder for checkpoints, when the "
                                                 "cluster names none")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in reports().items():
            print(f"{name:28s} {describe(name, fn)}")
        return

    from storelens.session import CHECKPOINT_CONF, build_session
    spark = build_session(f"storelens-{args.command}")
    if args.checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, args.checkpoint_dir)
    if args.command == "run":
        result = reports()[args.name](spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    else:
        from storelens.streaming import bus
        queries = bus.start_stream_etl(bus.read_message_stream(spark, args.bus), args.root,
                                       available_now=False, processing_time=args.trigger,
                                       dedup_horizon=args.dedup_horizon)
        for query in queries.values():
            query.awaitTermination()


if __name__ == "__main__":
    main()
