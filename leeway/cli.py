"""Command-line interface with one subcommand per job. Commands share results through the deployment directory."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leeway.errors import DescriptionError, LeewayError
from leeway.functions.times import to_period_index
from leeway.jobs import baseline, ingest, publish, reports, retrain, review, train
from leeway.models.onnx import OnnxModel
from leeway.models.trained import NUM_TREES
from leeway.plans import (
    baselines,
    datasets,
    drift,
    fleet,
    ingestion,
    quality,
    scoring,
    streams,
    training,
)
from leeway.scenarios import PHASES
from leeway.session import build_session
from leeway.sources import schemas, storage
from leeway.sources.catalog import ModelCatalog
from leeway.sources.channels import is_topic, read_messages
from leeway.sources.csv_files import layout_of
from leeway.sources.deployment import Deployment
from leeway.sources.lake import PERIOD_BATCHES, compact_lake
from leeway.sources.profiles import read_category_shares, read_numeric_baseline
from leeway.sources.tables import read_table, require_columns, require_path
from leeway.sources.telemetry import Telemetry
from leeway.sources.text_files import read_lines
from leeway.sources.training import read_training_table
from leeway.spec import CARD, SPECS, FeatureSpec, build_feature_spec
from leeway.streaming.closed_loop import ClosedLoopMonitor
from leeway.streaming.landing import start_ingestion
from leeway.streaming.monitor import MAX_OPEN_BATCHES, DriftMonitor, Watch
from leeway.streaming.quality import start_quality_tracking
from leeway.streaming.scoring import StreamScorer, start_scoring

QUERIES = {
    name: query
    for module in (
        ingestion,
        datasets,
        baselines,
        drift,
        training,
        scoring,
        quality,
        fleet,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "--deployment": {
        "required": True,
        "help": "folder for everything that the jobs produce",
    },
    "--monitor-id": {
        "type": int,
        "default": 1,
        "help": "marks this deployment's log lines and registry entries",
    },
    "--dataset": {
        "default": CARD.dataset,
        "help": f"{', '.join(SPECS)}, or one described to this deployment before",
    },
    "--describe": {
        "help": "JSON file that describes the dataset or its column names; the deployment remembers it"
    },
    "--source": {
        "required": True,
        "help": "labelled rows: a Parquet table, or a path that ends in .csv",
    },
    "--files": {"required": True, "help": "a delivered CSV file, or a folder of them"},
    "--channel": {
        "required": True,
        "help": "kafka://brokers/topic, or a folder of Parquet messages",
    },
    "--models": {"help": "model catalog (default: the deployment's)"},
    "--version": {"help": "model version (default: the one in force)"},
    "--profiles": {"help": "folder or table of profiles (default: the deployment's)"},
    "--lake": {"help": "event lake (default: the deployment's)"},
    "--fleet": {
        "help": "folder with a fleet's log tables (default: the deployment's own logs)"
    },
    "--trees": {"type": int, "default": NUM_TREES},
    "--scenario": {
        "choices": list(PHASES),
        "help": "rehearse this phase instead of sending the table",
    },
    "--drift-mode": {
        "choices": ["natural", "synthetic"],
        "default": "synthetic",
        "help": "how bank traffic drifts",
    },
    "--replay-pool": {
        "action": "store_true",
        "help": "rehearse only the late frauds and 3,000 other card rows",
    },
    "--fail-on-data-loss": {
        "action": "store_true",
        "help": "stop if a topic has dropped unread messages",
    },
    "--explained-rows": {
        "type": int,
        "help": "explain a sample of this size from each batch (default: every event)",
    },
    "--period-batches": {
        "type": int,
        "default": PERIOD_BATCHES,
        "help": "batches whose files are merged",
    },
    "--table": {"required": True, "help": "a Parquet table"},
    "--date-column": {"required": True, "help": "the column that dates the rows"},
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "earlier rows are the baseline",
    },
    "--days": {"type": int, "default": 7, "help": "length of a period"},
    "--drain": {
        "action": "store_true",
        "help": "work off the messages that are there, then stop",
    },
    "--open-batches": {
        "type": int,
        "default": MAX_OPEN_BATCHES,
        "help": "newest batches that wait for late messages",
    },
    "--if-requested": {
        "action": "store_true",
        "help": "do nothing unless a monitor has asked for a retrain",
    },
    "--old": {"required": True, "help": "the version that serves before the retrain"},
    "--data": {"required": True, "help": "folder of the standard tables"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the list command",
    },
}


class Invocation:
    """Hold a command's parsed arguments and resolve the inputs they refer to."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.arguments = spark, args
        dataset = getattr(args, "dataset", CARD.dataset)
        if path := getattr(args, "describe", None):
            dataset = self._read_description(path).dataset
            storage.write_document(
                spark,
                self.deployment.description(dataset),
                storage.read_document(spark, path),
            )
        self.spec = self.spec_of(dataset) if "deployment" in args else CARD

    def spec_of(self, dataset: str) -> FeatureSpec:
        """Return the dataset spec last saved in this deployment, falling back to the built-in spec."""
        spec_path = self.deployment.description(dataset)
        is_built_in = dataset in SPECS and not storage.exists(self.spark, spec_path)
        return SPECS[dataset] if is_built_in else self._read_description(spec_path)

    def catalog_of(self, spec: FeatureSpec, onnx_only: bool = False) -> ModelCatalog:
        path = self.deployment.catalog
        return ModelCatalog(
            self.spark,
            self.arguments.models or path,
            spec,
            successors=path,
            onnx_only=onnx_only,
        )

    def watch_of(self, spec: FeatureSpec) -> Watch:
        if spec.categorical:
            return Watch(
                spec, category_shares=read_category_shares(self.spark, self.profiles)
            )
        return Watch(spec, read_numeric_baseline(self.spark, self.profiles))

    def _read_description(self, path: str) -> FeatureSpec:
        require_path(self.spark, path, "description")
        try:
            return build_feature_spec(
                json.loads(storage.read_document(self.spark, path))
            )
        except json.JSONDecodeError as error:
            raise DescriptionError(f"{path} is not JSON: {error}") from error

    @property
    def built_in_specs(self) -> list[FeatureSpec]:
        return [self.spec_of(dataset) for dataset in SPECS]

    @property
    def deployment(self) -> Deployment:
        return Deployment(
            self.arguments.deployment.rstrip("/"), self.arguments.monitor_id
        )

    @property
    def catalog(self) -> ModelCatalog:
        return self.catalog_of(self.spec)

    @property
    def version(self) -> str:
        return self.arguments.version or self.catalog.serving_version()

    @property
    def profiles(self) -> str:
        return self.arguments.profiles or self.deployment.profiles

    @property
    def lake(self) -> str:
        return self.arguments.lake or self.deployment.lake(self.spec)

    @property
    def messages(self) -> DataFrame:
        is_strict = self.arguments.fail_on_data_loss and is_topic(
            self.arguments.channel
        )
        return read_messages(
            self.spark,
            self.arguments.channel,
            **{"failOnDataLoss": "true"} if is_strict else {},
        )

    @property
    def live(self) -> bool:
        return not self.arguments.drain

    @property
    def telemetry(self) -> Telemetry:
        if self.arguments.fleet:
            return Telemetry.of_fleet(self.spark, self.arguments.fleet)
        return Telemetry.of_deployment(self.spark, self.deployment)


def _ingest(run: Invocation) -> DataFrame:
    """Load incoming CSV files into the training table and quarantine invalid lines."""
    lines_df = read_lines(run.spark, run.arguments.files)
    valid_df, invalid_df = ingest.ingest_csv(
        lines_df, layout_of(run.spec), "file_path", run.deployment
    )
    return (
        valid_df.unionByName(invalid_df, allowMissingColumns=True)
        .groupBy("file_path", "problem")
        .count()
    )


def _train(run: Invocation) -> DataFrame:
    """Train, evaluate, save and register an initial model."""
    job = train.train_mixed_model if run.spec.categorical else train.train_numeric_model
    return job(
        run.spark, run.arguments.source, run.deployment, run.spec, run.arguments.trees
    )


def _baseline(run: Invocation) -> DataFrame:
    """Build the baseline profiles used for drift detection."""
    if run.spec.categorical:
        return baseline.build_mixed_baseline(
            run.spark, run.arguments.source, run.deployment, run.spec
        )
    return baseline.build_numeric_baseline(
        run.spark, run.arguments.source, run.catalog, run.version, run.deployment
    )


def _publish(run: Invocation) -> DataFrame:
    """Score a table, optionally simulating a drift scenario, and publish every row as an event."""
    scenario = run.arguments.scenario
    source_df = read_training_table(run.spark, run.arguments.source, run.spec)
    if scenario is None:
        traffic = publish.build_unshifted_traffic(source_df, run.spec)
    elif not run.spec.categorical:
        stddevs = read_numeric_baseline(run.spark, run.profiles).deviations
        input_df = (
            publish.replay_pool(source_df) if run.arguments.replay_pool else source_df
        )
        traffic = publish.simulate_card_traffic(input_df, stddevs, [scenario])
    else:
        traffic = publish.simulate_bank_traffic(
            source_df, run.arguments.drift_mode, [scenario]
        )
    published_df = publish.score_and_publish(
        traffic, run.catalog, run.version, run.arguments.channel
    )
    return published_df.groupBy("predicted_label").count()


def _monitor(run: Invocation) -> DataFrame:
    """Monitor a stream for drift: store events, write logs, raise alerts and request retraining."""
    config = run.watch_of(run.spec)
    if config.numeric and not isinstance(
        model := run.catalog.load(run.version), OnnxModel
    ):
        config = replace(
            config, explained_model=model, explained_rows=run.arguments.explained_rows
        )
    return _watch(
        DriftMonitor(run.spark, run.deployment, config, run.arguments.open_batches), run
    )


def _closed_loop(run: Invocation) -> DataFrame:
    """Monitor a card stream, retrain on the first alert, and continue scoring with the champion model."""
    version = run.arguments.old
    numeric_baseline = read_numeric_baseline(run.spark, run.profiles)
    training_df = read_training_table(run.spark, run.arguments.source, run.spec)
    retrainer = retrain.Retrainer.for_catalog(
        training_df, run.deployment, run.catalog, run.arguments.trees
    )
    config = Watch(run.spec, numeric_baseline)
    model = run.catalog.load(version)
    return _watch(
        ClosedLoopMonitor(
            retrainer, config, version, model, run.arguments.open_batches, run.live
        ),
        run,
    )


def _watch(monitor: DriftMonitor, run: Invocation) -> DataFrame:
    monitor.start(run.messages, run.live).awaitTermination()
    monitor.finish()
    return (
        monitor.verdicts()
        .filter("alert")
        .select("batch_id", "feature", "psi", "run_length")
    )


def _land(run: Invocation) -> None:
    """Ingest a stream's card and bank events into their event lakes."""
    start_ingestion(
        run.messages, run.deployment, run.built_in_specs, run.live
    ).awaitTermination()


def _score(run: Invocation) -> None:
    """Score a stream, switching to each newly promoted model."""
    StreamScorer(run.spark, run.deployment, run.catalog).start(
        run.messages, run.live
    ).awaitTermination()


def _serve(run: Invocation) -> None:
    """Score card and bank events in one stream with their ONNX models, switching on each promotion."""
    catalogs = [run.catalog_of(spec, onnx_only=True) for spec in run.built_in_specs]
    scorers = [StreamScorer(run.spark, run.deployment, catalog) for catalog in catalogs]
    start_scoring(scorers, run.messages, run.live).awaitTermination()


def _compact(run: Invocation) -> None:
    """Compact the small files in an event lake's closed periods."""
    print(
        f"Merged {compact_lake(run.spark, run.lake, run.spec, run.arguments.period_batches)} periods."
    )


def _review(run: Invocation) -> DataFrame:
    """Compare each period of any table with a dataset spec against its baseline rows, and log drift and alerts."""
    require_path(run.spark, run.arguments.table)
    df = run.spark.read.parquet(run.arguments.table)
    date_col = run.arguments.date_column
    require_columns(df, [date_col], run.arguments.table)
    period = to_period_index(date_col, run.arguments.since, run.arguments.days)
    return review.detect_table_drift(df, run.spec, period, run.deployment).filter(
        "alert"
    )


def _scorecard(run: Invocation) -> DataFrame:
    """Evaluate both monitors against the drift phases labelled in a message table."""
    configs = [run.watch_of(spec) for spec in run.built_in_specs]
    episodes_df = review.evaluate_drift_detection(
        read_table(run.spark, run.arguments.table, schemas.MESSAGES), configs
    )
    return storage.replace_table(episodes_df, run.deployment.report("detection"))


def _fleet_recovery(run: Invocation) -> DataFrame:
    """Report how much each served model degraded under drift and how much its successor recovered."""
    return reports.report_fleet_recovery(run.telemetry, run.deployment)


def _track_quality(run: Invocation) -> None:
    """Track a stream's model quality metrics by event time."""
    start_quality_tracking(
        run.messages, run.deployment, run.built_in_specs, run.live
    ).awaitTermination()


def _retrain(run: Invocation) -> None:
    """Retrain the model on baseline and event lake data, and promote or reject the candidate."""
    source = run.arguments.source
    only_if_requested = run.arguments.if_requested
    num_trees = run.arguments.trees
    outcome = retrain.retrain_and_promote(
        run.spark,
        source,
        run.lake,
        run.catalog,
        run.deployment,
        run.version,
        only_if_requested,
        num_trees,
    )
    print(outcome or "No retrain has been requested for this version.")


def _dashboard(run: Invocation) -> DataFrame:
    """Refresh the dashboard's summary metrics and panel tables."""
    return reports.refresh_dashboard(
        run.spark, run.telemetry, run.profiles, run.deployment, run.spec
    )


def _drift_report(run: Invocation) -> DataFrame:
    """Report model quality and drift metrics for each logged batch."""
    return reports.report_drift_against_accuracy(
        run.spark, run.telemetry, run.deployment
    )


def _verify_recovery(run: Invocation) -> DataFrame:
    """Compare a retrained card model with its predecessor on shifted data."""
    source = run.arguments.source
    old_version = run.arguments.old
    return reports.verify_recovery(
        run.spark,
        source,
        run.catalog,
        old_version,
        run.version,
        run.lake,
        run.telemetry,
        run.deployment,
    )


def _compare_scenarios(run: Invocation) -> DataFrame:
    """Compare the categorical drift of clean, perturbed and sub-population bank data."""
    return reports.compare_bank_scenarios(run.spark, run.arguments.source, run.profiles)


def _query(run: Invocation) -> DataFrame | None:
    """Run a built-in query on a directory containing the standard tables."""
    result_df = QUERIES[run.arguments.name](run.spark, run.arguments.data)
    return (
        result_df.write.parquet(run.arguments.output)
        if run.arguments.output
        else result_df
    )


_OUTPUT_OPTIONS = ["--deployment", "--monitor-id"]
_MODEL_OPTIONS = ["--models", "--version"]
_DATASET_OPTIONS = ["--dataset", "--describe"]
_STREAM_OPTIONS = ["--channel", "--drain", "--fail-on-data-loss"]

COMMANDS: dict[str, tuple[Callable[[Invocation], DataFrame | None], list[str]]] = {
    "ingest": (_ingest, [*_OUTPUT_OPTIONS, *_DATASET_OPTIONS, "--files"]),
    "train": (_train, [*_OUTPUT_OPTIONS, *_DATASET_OPTIONS, "--source", "--trees"]),
    "baseline": (
        _baseline,
        [*_OUTPUT_OPTIONS, *_MODEL_OPTIONS, *_DATASET_OPTIONS, "--source"],
    ),
    "publish": (
        _publish,
        [
            *_OUTPUT_OPTIONS,
            *_MODEL_OPTIONS,
            *_DATASET_OPTIONS,
            "--source",
            "--channel",
            "--scenario",
            "--drift-mode",
            "--replay-pool",
            "--profiles",
        ],
    ),
    "monitor": (
        _monitor,
        [
            *_OUTPUT_OPTIONS,
            *_MODEL_OPTIONS,
            *_STREAM_OPTIONS,
            *_DATASET_OPTIONS,
            "--profiles",
            "--open-batches",
            "--explained-rows",
        ],
    ),
    "closed-loop": (
        _closed_loop,
        [
            *_OUTPUT_OPTIONS,
            *_STREAM_OPTIONS,
            "--models",
            "--old",
            "--source",
            "--profiles",
            "--open-batches",
            "--trees",
        ],
    ),
    "review": (
        _review,
        [
            *_OUTPUT_OPTIONS,
            *_DATASET_OPTIONS,
            "--table",
            "--date-column",
            "--since",
            "--days",
        ],
    ),
    "land": (_land, [*_OUTPUT_OPTIONS, *_STREAM_OPTIONS]),
    "compact": (
        _compact,
        [*_OUTPUT_OPTIONS, *_DATASET_OPTIONS, "--lake", "--period-batches"],
    ),
    "score": (
        _score,
        [*_OUTPUT_OPTIONS, *_STREAM_OPTIONS, *_DATASET_OPTIONS, "--models"],
    ),
    "serve": (_serve, [*_OUTPUT_OPTIONS, *_STREAM_OPTIONS, "--models"]),
    "track-quality": (_track_quality, [*_OUTPUT_OPTIONS, *_STREAM_OPTIONS]),
    "retrain": (
        _retrain,
        [
            *_OUTPUT_OPTIONS,
            *_MODEL_OPTIONS,
            *_DATASET_OPTIONS,
            "--source",
            "--lake",
            "--if-requested",
            "--trees",
        ],
    ),
    "dashboard": (
        _dashboard,
        [*_OUTPUT_OPTIONS, *_DATASET_OPTIONS, "--fleet", "--profiles"],
    ),
    "drift-report": (_drift_report, [*_OUTPUT_OPTIONS, "--fleet"]),
    "fleet-recovery": (_fleet_recovery, [*_OUTPUT_OPTIONS, "--fleet"]),
    "scorecard": (_scorecard, [*_OUTPUT_OPTIONS, "--table", "--profiles"]),
    "verify-recovery": (
        _verify_recovery,
        [*_OUTPUT_OPTIONS, *_MODEL_OPTIONS, "--old", "--source", "--lake", "--fleet"],
    ),
    "compare-scenarios": (
        _compare_scenarios,
        [*_OUTPUT_OPTIONS, "--source", "--profiles"],
    ),
    "query": (_query, ["name", "--data", "--output"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leeway", description="Drift monitoring and retraining on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<28}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("leeway").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session(f"leeway {args.command}")
    try:
        if (result_df := handler(Invocation(spark, args))) is not None:
            result_df.show(50, truncate=60)
    except LeewayError as error:
        print(f"leeway {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
