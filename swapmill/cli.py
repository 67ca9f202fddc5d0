"""Command-line interface with one subcommand per job or report, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from swapmill import schemas
from swapmill.analytics import pools, traders, transactions, volume
from swapmill.functions.ids import format_for_display
from swapmill.functions.times import run_date
from swapmill.operators.ranking import top_rows
from swapmill.operators.swaps import NEWEST_FIRST, filter_by_pool
from swapmill.plans import (
    corrections,
    export,
    intake,
    maintenance,
    rebuild,
    refresh,
    setup,
    validate,
)
from swapmill.plans.lookups import pool_history, transaction_legs, write_work_list
from swapmill.queries import all_queries
from swapmill.session import start_session
from swapmill.sources.feed import FeedScope
from swapmill.sources.label_file import read_label_lines
from swapmill.sources.tables import Dataset
from swapmill.store import Store
from swapmill.streaming import feed, lookups, swaps
from swapmill.streaming.runner import LookupSource, TriggerConfig


class CommandContext(argparse.Namespace):
    """Parsed command-line arguments and the objects lazily built from them."""

    max_files = None

    @cached_property
    def spark(self) -> SparkSession:
        return start_session()

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.store_dir)

    @cached_property
    def data(self) -> Dataset:
        return Dataset(self.spark, self.data_dir)

    @cached_property
    def now(self) -> datetime:
        return self.run_time or datetime.now(UTC)

    @property
    def scope(self) -> FeedScope:
        return FeedScope(self.chain, self.contract, self.start_block)

    @property
    def pace(self) -> TriggerConfig:
        return TriggerConfig(self.every, self.max_files)

    @property
    def events_path(self) -> str:
        return self.data.path(schemas.POOL_EVENTS)

    def live(self, spec: schemas.TableSpec) -> LookupSource:
        """Return a loader that re-reads an input table for each micro-batch to pick up new files."""
        return partial(self.data.read, spec)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_address(text: str) -> bytes:
    return bytes.fromhex(text.removeprefix("0x"))


_OPTIONS = {
    "--store": {"dest": "store_dir", "required": True, "help": "folder of the store"},
    "--data": {
        "dest": "data_dir",
        "required": True,
        "help": "folder of the input tables",
    },
    "--run-time": {
        "type": _parse_utc_time,
        "help": "UTC time of the run (default: now)",
    },
    "--chain": {"type": int, "required": True, "help": "id of the chain"},
    "--contract": {
        "type": _parse_address,
        "required": True,
        "help": "address of the pool contract",
    },
    "--start-block": {"type": int, "default": 0, "help": "first block that counts"},
    "--every": {"help": "keep following at this interval, such as '30 seconds'"},
    "--max-files": {"type": int, "help": "files per micro-batch"},
    "--cap": {"type": int, "help": "handle no more than this many ids (default: all)"},
    "--limit": {"type": int, "help": "rows to deliver (default: all)"},
    "--top": {"type": int, "default": 20, "help": "length of the ranking"},
    "--pool": {"required": True, "help": "id of a pool, in hex"},
    "--tx": {"required": True, "help": "hash of a transaction, in hex"},
    "--since": {"type": date.fromisoformat, "required": True, "help": "first UTC day"},
    "--exports": {"required": True, "help": "folder of dated CSV exports"},
    "--responses": {"required": True, "help": "table or JSON files of API responses"},
    "--file": {"required": True, "help": "file to read"},
    "--gas": {"help": "gas table"},
    "--tokens": {"help": "token list"},
    "--labels": {"help": "label file"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "statement": {"metavar": "SQL", "help": "a query that names the stored tables"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}

_JOB_OPTIONS = ("--store", "--data", "--run-time")
_SCOPE_OPTIONS = ("--chain", "--contract", "--start-block")
_STREAMING_OPTIONS = ("--every", "--max-files")
_OUTPUT_OPTIONS = ("--output", "--limit")

Command = Callable[[CommandContext], int | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    display_df = format_for_display(df.toDF(*(f"c{i}" for i in range(len(df.columns)))))
    writer.writerows(
        display_df.selectExpr(
            *(f"string({name})" for name in display_df.columns)
        ).toLocalIterator()
    )


def _write_or_print(call: CommandContext, result_df: DataFrame) -> None:
    if call.limit is not None:
        result_df = result_df.limit(call.limit)
    if call.output:
        result_df.write.parquet(call.output)
    else:
        _print_rows(result_df)


def _print_validation_report(report_df: DataFrame) -> int:
    _print_rows(report_df)
    return 0 if report_df.where("NOT passed").isEmpty() else 1


@_register_command("init", *_JOB_OPTIONS)
def _init(call: CommandContext) -> None:
    """Create the store, registering any existing swap, gas and label tables in the input directory."""
    table_specs = (schemas.RAW_SWAPS, schemas.TX_GAS, schemas.ADDRESS_LABELS)
    setup.register_existing_tables(
        call.store, call.data, *filter(call.data.has, table_specs)
    )
    setup.init_store(call.store, call.now, call.data.optional(schemas.TOKEN_PRICES))


@_register_command("index", *_JOB_OPTIONS, *_SCOPE_OPTIONS, *_STREAMING_OPTIONS)
def _index(call: CommandContext) -> None:
    """Ingest new target-pool swaps from the feed into the raw swap table."""
    pools_source = call.live(schemas.POOLS)
    feed.index_swaps(
        call.store, call.events_path, call.scope, pools_source, call.run_time, call.pace
    )


@_register_command("refresh", *_JOB_OPTIONS)
def _refresh(call: CommandContext) -> None:
    """Run the nightly job: prices, labels, gas, facts and the export."""
    refresh.daily_refresh(call.store, call.data, call.now)


@_register_command("validate", *_JOB_OPTIONS)
def _validate(call: CommandContext) -> int:
    """Run the six data quality checks. Exits with 1 unless all pass."""
    return _print_validation_report(
        validate.validate_store(call.store, call.data.pools, call.now)
    )


@_register_command("explain", "--store", "--data", *_OUTPUT_OPTIONS)
def _explain(call: CommandContext) -> None:
    """List validation details: pools, coverage, label distribution and notable transactions."""
    _write_or_print(
        call,
        validate.get_validation_details(call.store, call.data.pools).orderBy(
            "section", "item"
        ),
    )


@_register_command("rebuild", *_JOB_OPTIONS, *_SCOPE_OPTIONS)
def _rebuild(call: CommandContext) -> int:
    """Set up, index, refresh and validate in one run. Exits with 1 unless all checks pass."""
    return _print_validation_report(
        rebuild.rebuild_from_feed(call.store, call.data, call.scope, call.now)
    )


@_register_command("mark-contracts", *_JOB_OPTIONS, "--cap")
def _mark_contracts(call: CommandContext) -> None:
    """Label senders as contracts or externally owned accounts based on their bytecode."""
    refresh.mark_contracts(
        call.store, call.data.optional(schemas.ACCOUNT_CODE), call.now, call.cap
    )


@_register_command("backfill-gas", *_JOB_OPTIONS, "--cap")
def _backfill_gas(call: CommandContext) -> None:
    """Backfill the gas table from fetched receipts and transactions."""
    receipts_df = call.data.optional(schemas.RECEIPTS)
    txs_df = call.data.optional(schemas.TXS)
    refresh.backfill_gas(call.store, receipts_df, txs_df, call.now, call.cap)


@_register_command("work-list", "--store", "--data", *_OUTPUT_OPTIONS)
def _list_pending_requests(call: CommandContext) -> None:
    """Store and list the pending lookup requests for the fetchers."""
    table = write_work_list(
        call.store, call.data.receipts, call.data.transactions, call.data.account_code
    )
    _write_or_print(call, table.read().orderBy("request", "batch_no", "lookup_id"))


@_register_command("import-labels", "--store", "--file", "--run-time")
def _import_labels(call: CommandContext) -> None:
    """Insert new addresses from a label file into the label table."""
    intake.import_labels(call.store, read_label_lines(call.spark, call.file), call.now)


@_register_command("repair", "--store", "--data", *_OUTPUT_OPTIONS)
def _repair_facts(call: CommandContext) -> None:
    """Repair facts with a stale hop index or stale gas values."""
    _write_or_print(call, maintenance.repair_stale_facts(call.store, call.data.pools))


@_register_command("heal", *_JOB_OPTIONS, *_SCOPE_OPTIONS, *_OUTPUT_OPTIONS)
def _reconcile_swaps(call: CommandContext) -> None:
    """Reconcile the store with the feed by upserting missing or changed swaps and their facts."""
    events_df = call.scope.select(call.data.pool_events)
    _write_or_print(
        call,
        corrections.upsert_raw_swaps(call.store, events_df, call.data.pools, call.now),
    )


@_register_command("rollback", *_JOB_OPTIONS)
def _rollback(call: CommandContext) -> None:
    """Replace the swaps and facts of blocks affected by a chain reorg."""
    corrections.rollback_reorged_blocks(
        call.store, call.data.reorg_logs, call.data.pools, call.now
    )


@_register_command("backfill-pools", *_JOB_OPTIONS, *_SCOPE_OPTIONS)
def _backfill_pools(call: CommandContext) -> None:
    """Backfill historical swaps and facts for new target pools."""
    events_df = call.scope.select(call.data.pool_events)
    corrections.backfill_pools(call.store, events_df, call.data.pools, call.now)


@_register_command("cluster", "--store")
def _compact_tables(call: CommandContext) -> None:
    """Compact every table into a few sorted files, merging in its appends and patch."""
    for table in call.store.tables().values():
        if table.has_files():
            maintenance.cluster_table(table)


@_register_command("restore", "--store", "--exports", "--run-time")
def _restore(call: CommandContext) -> None:
    """Overwrite the stored facts with the export for the run date."""
    export.restore_facts(call.store, call.exports, run_date(call.now))


@_register_command("changes", "--exports", "--since", "--run-time", *_OUTPUT_OPTIONS)
def _diff_exports(call: CommandContext) -> None:
    """List the facts that differ between an earlier export and the export for the run date."""
    _write_or_print(
        call,
        export.diff_exports(call.spark, call.exports, call.since, run_date(call.now)),
    )


@_register_command(
    "export", "--responses", "--exports", "--gas", "--tokens", "--labels", "--run-time"
)
def _manual_export(call: CommandContext) -> None:
    """Enrich swaps from saved API responses and write them as CSV, without a store."""
    lookup_paths = {"gas": call.gas, "tokens": call.tokens, "labels": call.labels}
    export.run_manual_export(
        call.spark, call.responses, call.exports, run_date(call.now), **lookup_paths
    )


@_register_command("follow-facts", "--store", "--data", "--every")
def _stream_facts(call: CommandContext) -> None:
    """Enrich the swaps indexed since the last run."""
    swaps.refresh_facts(
        call.store, call.store.raw_swaps, call.live(schemas.POOLS), call.pace
    )


@_register_command("follow-volume", "--store", "--data", "--every")
def _stream_volume(call: CommandContext) -> None:
    """Incrementally update each pool's hourly volume."""
    tokens_source = call.live(schemas.TOKENS)
    prices_source = call.live(schemas.TOKEN_PRICES)
    swaps.track_hourly_volume(
        call.store, call.store.raw_swaps, tokens_source, prices_source, call.pace
    )


@_register_command("follow-silences", "--store", "--run-time", "--every")
def _stream_inactivity_alerts(call: CommandContext) -> None:
    """Incrementally update inactivity alerts for pools with no swaps for a day."""
    swaps.track_pool_inactivity(
        call.store, call.store.raw_swaps, call.run_time, call.pace
    )


@_register_command("follow-sessions", "--store", "--every")
def _stream_sessions(call: CommandContext) -> None:
    """Incrementally update each signer's trading sessions."""
    swaps.track_sessions(call.store, call.store.raw_swaps, call.pace)


@_register_command(
    "follow-events", "--store", "--data", *_SCOPE_OPTIONS, *_STREAMING_OPTIONS
)
def _stream_events(call: CommandContext) -> None:
    """Route target-pool events to one table per event type."""
    feed.route_events(
        call.store, call.events_path, call.scope, call.live(schemas.POOLS), call.pace
    )


@_register_command(
    "follow-pools", "--store", "--data", *_SCOPE_OPTIONS, *_STREAMING_OPTIONS
)
def _stream_pools(call: CommandContext) -> None:
    """Incrementally update each pool's swap count, net flows and latest tick."""
    feed.track_pool_state(call.store, call.events_path, call.scope, call.pace)


@_register_command(
    "follow-liquidity", "--store", "--data", *_SCOPE_OPTIONS, *_STREAMING_OPTIONS
)
def _stream_liquidity(call: CommandContext) -> None:
    """Incrementally update each position's liquidity."""
    feed.track_liquidity(call.store, call.events_path, call.scope, call.pace)


@_register_command("follow-gas", "--store", "--data", *_STREAMING_OPTIONS)
def _stream_gas(call: CommandContext) -> None:
    """Join receipt and transaction lookups as they arrive."""
    receipts_path = call.data.path(schemas.RECEIPTS)
    txs_path = call.data.path(schemas.TXS)
    lookups.join_gas_lookups(call.store, receipts_path, txs_path, call.pace)


@_register_command("follow-labels", *_JOB_OPTIONS, *_STREAMING_OPTIONS)
def _stream_labels(call: CommandContext) -> None:
    """Upsert sender labels as bytecode lookups arrive."""
    lookups.upsert_labels(
        call.store, call.data.path(schemas.ACCOUNT_CODE), call.run_time, call.pace
    )


@_register_command("pool", "--store", "--data", "--pool")
def _show_pool(call: CommandContext) -> None:
    """Show a pool's tokens, fee, swap count and USD volume."""
    pool_df, swaps_df = (
        filter_by_pool(df, call.pool)
        for df in (call.data.pools, call.store.raw_swaps.read())
    )
    metadata_df = pools.build_pool_metadata(
        pool_df, call.data.tokens, swaps_df, call.store.prices.read()
    )
    _print_rows(pools.flatten_tokens(metadata_df))


@_register_command("swaps", "--store", "--pool", *_OUTPUT_OPTIONS)
def _list_pool_swaps(call: CommandContext) -> None:
    """List a pool's raw swaps, newest first."""
    _write_or_print(
        call, pool_history(call.store, call.pool, call.limit).orderBy("place")
    )


@_register_command("facts", "--store", "--top")
def _show_recent_facts(call: CommandContext) -> None:
    """Show the most recent facts."""
    _print_rows(top_rows(call.store.facts.read(), NEWEST_FIRST, call.top))


@_register_command("hops", "--store", "--tx", *_OUTPUT_OPTIONS)
def _list_hops(call: CommandContext) -> None:
    """List the swaps of one transaction in order, each beside its fact."""
    _write_or_print(call, transaction_legs(call.store, call.tx))


@_register_command("volume", "--store", "--data", "--since", *_OUTPUT_OPTIONS)
def _list_daily_volume(call: CommandContext) -> None:
    """List each target pool's daily volume since a given date."""
    facts_df = call.store.facts.read_days(call.since)
    daily_volume_df = volume.compute_daily_volume(
        facts_df, call.data.tokens, call.store.prices.read()
    )
    _write_or_print(call, daily_volume_df.orderBy("block_date", "pool_address"))


@_register_command("traders", "--store", "--top")
def _show_top_traders(call: CommandContext) -> None:
    """Show the traders with the largest net flow of token0."""
    _print_rows(
        traders.get_top_traders(
            call.store.facts.read(), call.store.labels.read(), call.top
        )
    )


@_register_command("gas", "--store", *_OUTPUT_OPTIONS)
def _gas(call: CommandContext) -> None:
    """List gas statistics by flow source and hop index."""
    _write_or_print(
        call,
        transactions.summarize_gas(call.store.facts.read()).orderBy(
            "flow_source", "hop_index"
        ),
    )


@_register_command("sql", "statement", "--store", *_OUTPUT_OPTIONS)
def _run_sql(call: CommandContext) -> None:
    """Run a SQL query over the stored tables."""
    _write_or_print(call, call.store.sql(call.statement))


@_register_command("query", "name", "--data", *_OUTPUT_OPTIONS)
def _run_query(call: CommandContext) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_print(call, all_queries()[call.name](call.spark, call.data_dir))


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv``, run the selected subcommand and return its exit code."""
    parser = argparse.ArgumentParser(prog="swapmill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    call = parser.parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swapmill").setLevel(logging.INFO)
    return call.run(call) or 0
