"""Command-line entry point: ``python -m quarry JOB INPUT_DIR OUTPUT_DIR [--param value ...]``.

Jobs:
  candidate-shortlist   clean the candidate export, profile nulls, write the shortlist
  candidate-ingest      load candidates with a declared schema, quarantine invalid rows
  job-change            score how likely each candidate is to seek a job change
  brazil-housing        harmonise both Brazil exports and write the price summaries
  mexico-import         load a folder of Mexico City listing files (CSV) as one table
  mexico-price-model    clean Mexico City files, fit the ridge model, write predictions
  comparable-prices     value apartments from the nearest listed ones
  pm25-forecast         build the PM2.5 series, sweep AR orders, walk forward
  site-walk-forward     walk-forward forecasts of every site's particle series, by site
  readings-ingest       flatten, de-duplicate and quarantine sensor documents
  damage-classifier     district extract, baselines, logistic and tree models, predictions
  building-files        classify buildings in CSV files with a saved tree (--model_dir FOLDER)

Parameters are passed as ``--name value`` and forwarded to the job (integers are
converted).  The session comes from the environment (``spark-submit`` settings).
"""

from __future__ import annotations

import argparse
import json
import sys


def _jobs():
    from quarry.plans import air_quality, brazil, buildings, candidates, comparables, mexico

    return {
        "candidate-shortlist": candidates.run_candidate_shortlist,
        "candidate-ingest": candidates.run_candidate_ingest,
        "job-change": candidates.run_job_change_model,
        "brazil-housing": brazil.run_brazil_housing_summary,
        "mexico-import": mexico.run_listing_import,
        "mexico-price-model": mexico.run_mexico_price_model,
        "comparable-prices": comparables.run_comparable_prices,
        "pm25-forecast": air_quality.run_air_quality_forecast,
        "site-walk-forward": air_quality.run_site_series_walk_forward,
        "site-day-ahead": air_quality.run_site_day_ahead_forecast,
        "readings-ingest": air_quality.run_readings_ingest,
        "damage-classifier": buildings.run_damage_classifier,
        "building-files": buildings.run_building_file_scoring,
    }


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(_jobs()))
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    args, extra = parser.parse_known_args(argv)
    if len(extra) % 2:
        parser.error("parameters must come in --name value pairs")
    params = {extra[i].lstrip("-").replace("-", "_"): _value(extra[i + 1]) for i in range(0, len(extra), 2)}
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = _jobs()[args.job](spark, args.input_dir, args.output_dir, **params)
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
