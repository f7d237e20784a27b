"""Run the courtside jobs from the command line (typically through spark-submit).

    python -m courtside features RAW_DIR OUT_DIR
    python -m courtside train    RAW_DIR OUT_DIR
    python -m courtside forecast RAW_DIR MODEL_DIR OUT_DIR [--season 2027]

`features` writes the training and scoring tables; `train` builds them,
evaluates, fits, saves the model under OUT_DIR/model-run/model and scores
every request; `forecast` scores one season with a saved model. Set
`spark.checkpoint.dir` to shared storage when submitting.
"""

from __future__ import annotations

import argparse

from courtside.plans import jobs
from courtside.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtside")
    sub = parser.add_subparsers(dest="command", required=True)
    f = sub.add_parser("features", help="raw tables to training and scoring tables")
    f.add_argument("raw_dir")
    f.add_argument("out_dir")
    t = sub.add_parser("train", help="features, evaluation, stacked ensemble and request predictions")
    t.add_argument("raw_dir")
    t.add_argument("out_dir")
    c = sub.add_parser("forecast", help="score one season with a saved ensemble")
    c.add_argument("raw_dir")
    c.add_argument("model_dir")
    c.add_argument("out_dir")
    c.add_argument("--season", type=int, default=jobs.FORECAST_SEASON)
    args = parser.parse_args(argv)

    spark = build_session(app=f"courtside-{args.command}")
    if args.command == "features":
        print(jobs.build_features(spark, args.raw_dir, args.out_dir).summary)
    elif args.command == "train":
        feats = jobs.build_features(spark, args.raw_dir, f"{args.out_dir}/features")
        preds = jobs.train_and_score(spark, feats.train, feats.scoring, f"{args.out_dir}/model-run")
        print(f"scored {preds.count()} requests")
    else:
        fc = jobs.forecast_season(spark, args.raw_dir, args.model_dir, args.out_dir, season=args.season)
        print(f"forecast {fc.count()} requests of {args.season}")
    spark.stop()


if __name__ == "__main__":
    main()
