"""Shared, lazily built pieces of an export over one folder of landed tables.

Each piece is computed once per context. Keys and links come from narrow
outlines of all issues. Documents are read for the issues of the context alone,
with the members it needs, and checkpointed because every other piece (users,
custom fields, records) starts from them.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.config import ExportConfig
from issueflow.operators import custom_fields as cf
from issueflow.operators import identity as idn
from issueflow.operators import records as rec
from issueflow.operators.links import extract_links
from issueflow.operators.lookups import Lookup
from issueflow.session import cut_lineage
from issueflow.sources import files, state
from issueflow.sources.catalog import allowed_fields
from issueflow.sources.issues import first_valid_fetches
from issueflow.sources.tables import read_table


@dataclass
class Inputs:
    fetches: DataFrame
    pages: DataFrame
    catalog: DataFrame
    projects: DataFrame
    profiles: DataFrame
    searches: DataFrame
    exemption_lines: DataFrame
    account_lines: DataFrame
    ledger_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Inputs":
        return cls(
            fetches=read_table(spark, root, "issue_fetches"),
            pages=read_table(spark, root, "search_pages", optional=True),
            catalog=read_table(spark, root, "field_catalog", optional=True),
            projects=read_table(spark, root, "projects", optional=True),
            profiles=read_table(spark, root, "user_profiles", optional=True),
            searches=read_table(spark, root, "account_searches", optional=True),
            exemption_lines=read_table(spark, root, "exemption_lines", optional=True),
            account_lines=read_table(spark, root, "account_lines", optional=True),
            ledger_lines=read_table(spark, root, "ledger_lines", optional=True),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str) -> "Inputs":
        """The same inputs from landed JSON responses and text state files."""
        record = lambda name: files.read_records(spark, folder, name)
        lines = lambda name: files.read_lines(spark, folder, name)
        return cls(
            fetches=files.read_issue_responses(spark, f"{folder.rstrip('/')}/issue_fetches.json"),
            pages=record("search_pages"),
            catalog=record("field_catalog"),
            projects=record("projects"),
            profiles=record("user_profiles"),
            searches=record("account_searches"),
            exemption_lines=lines("exemption_lines"),
            account_lines=lines("account_lines"),
            ledger_lines=lines("ledger_lines"),
        )


class ExportContext:
    """Pieces of an export; `state_dir`, when given, adds our own stored state."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        cfg: ExportConfig,
        state_dir: str | None = None,
        scope: DataFrame | None = None,
        parent: "ExportContext | None" = None,
        ledger_before_run: int | None = None,
        issues: DataFrame | None = None,
        members: tuple[str, ...] | None = None,
        changelog: bool = True,
    ):
        self.spark = spark
        self.inputs = inputs
        self.cfg = cfg
        self.state_dir = state_dir
        self._scope = scope
        self._parent = parent
        self.ledger_before_run = ledger_before_run
        self._given = issues  # first valid fetches that are known already
        self._members = members  # the only members of fields that are needed; one ending in _ names all that begin so
        self._changelog = changelog

    def for_keys(self, keys: DataFrame) -> "ExportContext":
        """A context whose issues are only those with the given keys (users,
        custom fields and records are then built for those issues alone)."""
        return ExportContext(
            self.spark, self.inputs, self.cfg, self.state_dir, keys.select("key").distinct(), self,
            self.ledger_before_run, self._given, self._members, self._changelog,
        )

    def with_members(self, *members: str) -> "ExportContext":
        """This context, reading no more of issue documents than the given members, and no change history."""
        narrow = copy(self)
        narrow._members, narrow._changelog = members, False
        return narrow

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, cfg: ExportConfig | None = None, state_dir: str | None = None):
        return cls(spark, Inputs.load(spark, root), cfg or ExportConfig(), state_dir)

    # --- stored state -------------------------------------------------
    @cached_property
    def _user_state(self):
        if self.state_dir is None:
            return None
        return state.read_user_state(self.spark, self.state_dir)

    @cached_property
    def stored_flags(self) -> DataFrame:
        if self._user_state is not None:
            return self._user_state[0]
        return state.read_exemption_state(self.inputs.exemption_lines)

    @cached_property
    def stored_accounts(self) -> DataFrame:
        if self._user_state is not None:
            return self._user_state[1]
        return state.read_account_state(self.inputs.account_lines)

    @cached_property
    def state_ledger(self) -> DataFrame:
        """Rows our own runs appended (export, key, external_id, batch_no, run_id)."""
        if self.state_dir is None:
            return self.spark.createDataFrame([], state.LEDGER_SCHEMA)
        ledger = state.read_state_ledger(self.spark, self.state_dir)
        if self.ledger_before_run is not None:
            ledger = ledger.where(F.col("run_id") < self.ledger_before_run)
        return ledger

    @cached_property
    def imported_ledger_keys(self) -> DataFrame:
        """Keys of the earlier exporter's ledger, from its lines and from the table
        migrated to the state folder (they carry no ids)."""
        keys = state.read_ledger(self.inputs.ledger_lines)
        if self.state_dir is None:
            return keys
        return keys.unionByName(state.read_imported_ledger(self.spark, self.state_dir)).distinct()

    @cached_property
    def ledger_keys(self) -> DataFrame:
        """Every key an earlier run exported: imported lines and our own ledger."""
        return (
            self.imported_ledger_keys
            .unionByName(self.state_ledger.select("key"))
            .distinct()
        )

    # --- issues -------------------------------------------------------
    def _carried(self) -> dict[str, Column]:
        fields = F.col("fields")
        if self._members is not None:
            needed = lambda k: reduce(or_, [k.startswith(m) if m.endswith("_") else k == m for m in self._members], F.lit(False))
            fields = F.transform_values("fields", lambda k, text: F.when(needed(k), text))  # the rest keep their places
        changelog = F.col("changelog") if self._changelog else F.lit(None).cast(self.inputs.fetches.schema["changelog"].dataType)
        return {"fetched_at": F.col("fetched_at"), "fields": fields, "changelog": changelog}

    @cached_property
    def outlines(self) -> DataFrame:
        """key, seq and link entries of the first valid fetch of every key: enough to
        find out what an export holds before any document is read."""
        if self._parent is not None:
            return self._parent.outlines.join(self._scope, "key", "left_semi")
        if self._given is not None:
            return self._given
        links = F.map_filter("fields", lambda k, _: k == "issuelinks")
        return cut_lineage(first_valid_fetches(self.inputs.fetches, {"fields": links}), "outlines")

    @cached_property
    def issues(self) -> DataFrame:
        """First valid fetch of every key of the context, checkpointed: key, seq, fetched_at,
        fields and changelog, with the members that are needed."""
        if self._given is not None:
            return self._given if self._scope is None else cut_lineage(self._given.join(self._scope, "key", "left_semi"))
        fetches = self.inputs.fetches
        if self._scope is not None:
            taken = Lookup(self.outlines.select("key", "seq"), self.cfg.broadcast_rows)
            fetches = taken.join(fetches, ["key", "seq"], "left_semi")
        return cut_lineage(first_valid_fetches(fetches, self._carried()), "issues")

    @cached_property
    def links(self) -> DataFrame:
        return extract_links(self.outlines)

    # --- custom fields ------------------------------------------------
    @cached_property
    def allowed(self) -> Lookup:
        return Lookup(allowed_fields(self.inputs.catalog, self.cfg), self.cfg.broadcast_rows)

    @cached_property
    def unpivoted(self) -> DataFrame:
        return cf.unpivot_custom_fields(self.issues)

    @cached_property
    def attached(self) -> DataFrame:
        return cf.attach_field_catalog(self.unpivoted, self.allowed)

    @cached_property
    def unwrapped(self) -> DataFrame:
        return cf.unwrap_field_values(self.attached)

    # --- users --------------------------------------------------------
    @cached_property
    def refs(self) -> DataFrame:
        """Every user reference, written once: resolving users and attaching the
        identities both read it, and building it parses every issue's JSON."""
        return cut_lineage(idn.user_references(self.issues, self.unwrapped, self.cfg), "refs")

    @cached_property
    def identities(self) -> Lookup:
        i = self.inputs
        return idn.identity_lookup(self.refs, self.stored_flags, i.profiles, self.stored_accounts, i.searches, self.cfg)

    @cached_property
    def resolved_refs(self) -> DataFrame:
        return idn.attach_identities(self.refs, self.identities, self.cfg)

    # --- records ------------------------------------------------------
    @cached_property
    def finals(self) -> DataFrame:
        pickers = cf.picker_values(self.resolved_refs.where(F.col("role").isin("userpicker", "multiuserpicker")))
        return cf.final_values(self.unwrapped, pickers)

    @cached_property
    def collected(self) -> DataFrame:
        return cf.collect_custom_fields(self.issues, self.finals)

    @cached_property
    def _records(self):
        return rec.issue_records(self.issues, self.resolved_refs, self.collected, self.cfg)

    @property
    def records(self) -> DataFrame:
        return self._records[0]

    @property
    def rejects(self) -> DataFrame:
        return self._records[1]
