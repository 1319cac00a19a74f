"""Split exports into numbered incremental loads, assigning each row to exactly one load.

Loads are bounded by ``exported_at``: load 1 ends on the first cutoff in ``load_ends``, load 2 on
the second, and so on. A final cutoff of None includes all remaining rows. Later runs must repeat
the same cutoffs and may append new ones. Late-arriving rows (rows in a new file whose load has
already finished) go into the next load, or into a separate load if no cutoff was added.

Each load plan and its input files are checkpointed next to the table before its loads start.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from ordermill.errors import OrdermillError, SettingsError
from ordermill.functions.calendar import exported_between
from ordermill.jobs.common import FILE_ID, Job
from ordermill.storage import glob, read_text_file, write_text_file

LoadEnds = Sequence[date | None]
Load = tuple[int, list[DataFrame]]

_REST = "rest"


@dataclass(frozen=True)
class _LoadPlan:
    """The loads planned for one run, numbered from ``first_no``.

    The first ``earlier`` cutoffs in ``ends`` come from previous runs. ``counts`` holds row counts
    up to the last cutoff, by export and file. ``late`` lists the late-arriving files that contain
    rows for previous runs' loads.
    """

    ends: list[str] = field(default_factory=list)
    earlier: int = 0
    first_no: int = 0
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    late: dict[str, list[str]] = field(default_factory=dict)

    @property
    def last_no(self) -> int:
        return self.first_no + max(len(self.ends) - self.earlier - 1, 0)

    def loads(self, exports: Mapping[str, DataFrame]) -> Iterator[Load]:
        for index, load_no in enumerate(
            range(self.first_no, self.last_no + 1), self.earlier
        ):
            in_window = lit(False)
            if index < len(self.ends):
                start = _parse_load_end(self.ends[index - 1]) if index else None
                in_window = exported_between(start, _parse_load_end(self.ends[index]))
            late_files = self.late if load_no == self.first_no else {}
            is_late = _is_before_last_end(self.ends[: self.earlier])
            load_dfs = [
                df.filter(
                    in_window | is_late & _is_in_files(late_files.get(name, ()))
                ).drop(FILE_ID)
                for name, df in exports.items()
            ]
            yield load_no, load_dfs


def pending_loads(
    job: Job,
    folder: str,
    exports: Mapping[str, DataFrame],
    load_ends: LoadEnds,
    is_finished: Callable[[int], bool],
) -> Iterator[Load]:
    """Yield each unfinished load's number and rows from ``exports``, which must have ``FILE_ID``.

    Apply each load before requesting the next. New rows cannot be distinguished from old ones in a
    catalog table or a source whose files were rewritten. Such a source is accepted only if its row
    count for the finished loads matches the recorded count; otherwise the run fails.
    """
    if any(
        earlier >= later
        for earlier, later in pairwise(end or date.max for end in load_ends)
    ):
        raise SettingsError("the ends of the loads must ascend")
    ends, plan = [str(end or _REST) for end in load_ends], _read_latest_plan(
        job, folder
    )
    if ends[: len(plan.ends)] != plan.ends:
        raise SettingsError(
            f"the loads must begin with those of earlier runs: {plan.ends}"
        )

    late_files = {}
    counts = {}
    planned_exports = dict(exports)
    was_interrupted = bool(plan.ends) and not is_finished(plan.last_no)
    for name, df in exports.items():
        count_exprs = (
            count_if(_is_before_last_end(cutoffs)) for cutoffs in (plan.ends, ends)
        )
        file_counts = (
            df.groupBy(col(FILE_ID).cast("string")).agg(*count_exprs).collect()
        )
        actual, recorded = {
            file: count for file, count, _ in file_counts
        }, plan.counts.get(name, {})
        counts[name] = {file: count for file, _, count in file_counts}
        if all(actual.get(file, 0) == count for file, count in recorded.items()):
            late_files[name] = [
                file for file, count in actual.items() if count and file not in recorded
            ]
            planned_exports[name] = df.filter(
                ~_is_in_files(actual.keys() - recorded.keys())
            )
        elif sum(actual.values()) != sum(recorded.values()) or (
            was_interrupted and plan.late.get(name)
        ):
            raise OrdermillError(
                f"{name} was rewritten: it has {sum(actual.values())} rows for loads that took "
                f"{sum(recorded.values())}; build the table anew in another state folder"
            )

    if was_interrupted:
        yield from (
            load for load in plan.loads(planned_exports) if not is_finished(load[0])
        )
    if ends != plan.ends or any(late_files.values()):
        plan = _LoadPlan(ends, len(plan.ends), plan.last_no + 1, counts, late_files)
        plan_path = f"{folder}/loads/{plan.first_no:010d}.json"
        write_text_file(job.spark, plan_path, json.dumps(asdict(plan)))
        yield from plan.loads(exports)


def _read_latest_plan(job: Job, folder: str) -> _LoadPlan:
    """Read the latest plan, skipping partially written files because their loads never started."""
    for plan_path in sorted(glob(job.spark, folder, "loads/*.json"), reverse=True):
        with suppress(json.JSONDecodeError):
            return _LoadPlan(**json.loads(read_text_file(job.spark, plan_path)))
    return _LoadPlan()


def _parse_load_end(end: str) -> date | None:
    return None if end == _REST else date.fromisoformat(end)


def _is_before_last_end(ends: Sequence[str]) -> Column:
    return exported_between(None, _parse_load_end(ends[-1])) if ends else lit(False)


def _is_in_files(file_ids: Iterable[str]) -> Column:
    id_literals = ", ".join(f"{int(file_id)}L" for file_id in file_ids)
    return expr(f"{FILE_ID} IN ({id_literals})") if id_literals else lit(False)
