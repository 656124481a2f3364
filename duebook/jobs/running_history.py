"""Incrementally maintain a per-contract summary of a monthly source in which any month may change.

Monthly summaries are stored separately and recomputed only when that month's source files change.
The per-contract table aggregates those summaries. Each of its batches records the months it covers,
so after a change, processing resumes from the latest unaffected batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sources import SourceTable
from duebook.sources.versions import get_month_fingerprints
from duebook.storage import files, tables
from duebook.storage.batches import KeyedTable
from duebook.storage.scratch import cached

Transform = Callable[[DataFrame], DataFrame]
# Maps each report date (ISO string) to a checksum of that month's summaries.
Months = dict[str, str]


@dataclass(frozen=True)
class IncrementalHistory:
    """An incrementally maintained summary of `source`, stored at `path`.

    Attributes:
        summarise: Transforms source rows into distinct summaries, each with its `report_date`.
        combine: Merges already combined summaries with the summaries of later months.
    """

    spark: SparkSession
    source: SourceTable
    data_dir: str
    path: str
    summarise: Transform
    combine: Transform
    view: str | None = None

    def take_in(self, end_date: date = date.max, *, keep_absent: bool = True) -> Months:
        """Summarise new and changed months up to `end_date`, and return all stored months.

        Months missing from the source are treated as archived and are still returned, unless
        `keep_absent` is False.
        """
        state = self._state()
        versions, months_by_file = get_month_fingerprints(
            self.spark, self.source, self.data_dir, state["files"]
        )
        stale_versions = {
            month: version
            for month, version in versions.items()
            if month <= str(end_date) and state["versions"].get(month) != version
        }
        if stale_versions or months_by_file != state["files"]:
            state["files"] = months_by_file
            state["months"] |= self._summarise_again(list(stale_versions), state)
            state["versions"] |= stale_versions
            self._save(state)
        stored_months = state["months"]
        return {
            month: stored_months[month]
            for month in stored_months
            if keep_absent or month in versions
        }

    def combined(self, months: Months, end_date: date = date.max) -> DataFrame:
        """Return the combined summaries from a batch covering exactly `months` up to `end_date`."""
        target_months = {
            month: checksum
            for month, checksum in months.items()
            if month <= str(end_date)
        }
        batch_id, covered_months = self._closest_batch(target_months)
        if covered_months != target_months:
            batch_id = self._add_batch(batch_id, covered_months, target_months)
        return self._table.read(as_of=batch_id)

    def make_current(self, months: Months) -> DataFrame:
        """Like `combined`, but also publish the result as the latest batch, visible to readers."""
        batch_id, covered_months = self._closest_batch(months)
        if covered_months != months or batch_id != self._last_batch():
            self._add_batch(batch_id, covered_months, months)
        self._table.publish()
        return self._table.read()

    def _summarise_again(self, months: list[str], state: dict) -> Months:
        """Recompute the summaries for `months`, write those that changed, and return checksums."""
        summaries, stored_months = (
            self._summaries.filter(_in_months(months)),
            state["months"],
        )
        row_hash = F.xxhash64(F.to_json(F.struct(*summaries.columns)))
        with cached(summaries):
            checksum_rows = (
                summaries.groupBy("report_date")
                .agg(F.hex(F.bit_xor(row_hash)))
                .collect()
            )
            checksums = dict.fromkeys(months, "empty") | {
                str(day): checksum for day, checksum in checksum_rows
            }
            if changed := [
                month
                for month in months
                if checksums[month] != stored_months.get(month)
            ]:
                # Invalidate these months first, so the next run does not trust a partial write.
                stored_months |= dict.fromkeys(changed, "unknown")
                state["versions"] |= dict.fromkeys(changed)
                self._save(state)
                rebalanced = summaries.hint("rebalance", "report_date")
                report_dates = _parse_dates(changed)
                tables.store_months(rebalanced, self._months_path, report_dates)
        return checksums

    def _closest_batch(self, target_months: Months) -> tuple[int, Months]:
        """Find the batch covering the longest prefix of `target_months`; its id is -1 if none."""
        sorted_months = sorted(target_months.items())
        best_match = (-1, {})
        for batch_id in self._table.batches():
            covered_months = files.read_json_metadata(
                self.spark, self._note("_covered", batch_id), {}
            )
            is_prefix = (
                sorted(covered_months.items()) == sorted_months[: len(covered_months)]
            )
            if is_prefix and len(covered_months) > len(best_match[1]):
                best_match = (batch_id, covered_months)
        return best_match

    def _add_batch(
        self, base_batch_id: int, covered_months: Months, target_months: Months
    ) -> int:
        last_batch_id = self._last_batch()
        schema = self._summaries.schema
        monthly_df = tables.read_table(self.spark, self._months_path, schema)
        new_df = monthly_df.filter(
            _in_months(target_months.keys() - covered_months.keys())
        ).drop("report_date")
        files.write_json_metadata(
            self.spark, self._note("_covered", last_batch_id + 1), target_months
        )
        if base_batch_id == last_batch_id:
            self._table.merge(new_df, last_batch_id + 1, self.combine)
        else:
            base_df = self._table.read(as_of=base_batch_id).select(*new_df.columns)
            self._table.replace_all(
                self.combine(base_df.unionByName(new_df)), last_batch_id + 1
            )
        return last_batch_id + 1

    def _last_batch(self) -> int:
        return next(self._table.batches(), -1)

    def _state(self) -> dict:
        """Load the latest state: months per file, ingested file versions and stored months.

        Saves alternate between two metadata files, so one stays intact if a run is interrupted.
        """
        initial_state = {"saves": 0, "files": {}, "versions": {}, "months": {}}
        states = (
            files.read_json_metadata(
                self.spark, self._note("_state", slot), initial_state
            )
            for slot in (0, 1)
        )
        return max(states, key=lambda state: state["saves"])

    def _save(self, state: dict) -> None:
        state["saves"] += 1
        files.write_json_metadata(
            self.spark, self._note("_state", state["saves"] % 2), state
        )

    def _note(self, subdir: str, file_id: int) -> str:
        return files.join(self.path, subdir, f"{file_id}.json")

    @property
    def _months_path(self) -> str:
        return f"{self.path}_by_month"

    @cached_property
    def _summaries(self) -> DataFrame:
        return self.summarise(self.source.read(self.spark, self.data_dir))

    @cached_property
    def _table(self) -> KeyedTable:
        schema = self.combine(self._summaries.drop("report_date")).schema
        return KeyedTable(
            self.spark, self.path, schema, ["contract_number"], view=self.view
        )


def _parse_dates(months: Iterable[str]) -> list[date]:
    return [date.fromisoformat(month) for month in months]


def _in_months(months: Iterable[str]) -> Column:
    return F.col("report_date").isin(_parse_dates(months))
