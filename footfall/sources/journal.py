"""The curated table's transaction log, shared by all jobs that load or read it.

Loaders check which exports are already in the table, so each is loaded only once, whether by a
rebuild, a stream or a notification. The marts check which visitors and dates have changed since
their last build. The journal is a directory with one small JSON entry per change.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import count
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from footfall.functions.events import VISITOR_KEY
from footfall.sources.files import Location

# Every Nth entry is a snapshot of all loaded exports, so a lookup reads at most N entries.
FULL_LIST_EVERY = 50


class Load(NamedTuple):
    """The loaded version of an export and the date partitions that may contain its rows."""

    version: str
    dates: list[date | None]


@dataclass(frozen=True)
class Change:
    """A journal entry: the ``dates`` written, the dates ``emptied`` and the affected exports."""

    kind: Literal["rebuild", "append", "replace", "rearrange"]
    dates: list[date | None]
    loads: dict[str, Load | None]
    emptied: Sequence[date | None] = ()
    lists_all_loads: bool = False
    rows_per_file: int = 0
    is_worth_gathering: bool = True
    files_before: str = ""
    id: str = field(default_factory=lambda: uuid4().hex)


@dataclass(frozen=True)
class Journal:
    folder: Location

    def loads(self) -> dict[str, Load]:
        """Return the exports currently loaded in the table, keyed by URI."""
        loads_by_uri = {}
        for change in self._newest_first():
            loads_by_uri = change.loads | loads_by_uri
            if change.kind == "rebuild" or change.lists_all_loads:
                break
        return {uri: load for uri, load in loads_by_uri.items() if load}

    def state(self) -> str:
        """Return an ID for the table's current state, unique across tables and versions."""
        return next((change.id for change in self._newest_first()), self.folder.uri())

    def since(self, state_id: str) -> list[Change] | None:
        """Return the changes after ``state_id``, or None if it is unknown or predates a rebuild."""
        changes = []
        for change in self._newest_first():
            if change.id == state_id:
                return changes
            if change.kind == "rebuild" or not state_id:
                return None
            changes.append(change)
        return changes if state_id == self.folder.uri() else None

    def dates_since(self, state_id: str) -> set[date | None] | None:
        """Return the dates changed after ``state_id``, or None if :meth:`since` returns None."""
        changes = self.since(state_id)
        return None if changes is None else get_changed_dates(changes)

    def visitors(self, changes: Sequence[Change]) -> DataFrame:
        """Return the visitors whose events were inserted, updated or deleted by these changes."""
        paths = [self._visitor_list(change).path for change in changes]
        return (
            self.folder.spark.read.schema(f"{VISITOR_KEY} string")
            .parquet(*paths)
            .distinct()
        )

    def begin(self, change: Change, changed: DataFrame | None = None) -> None:
        """Record a change as pending, with the visitors in ``changed``, before it is applied."""
        if changed is not None:
            changed.select(VISITOR_KEY).distinct().write.parquet(
                self._visitor_list(change).path
            )
        if change.kind != "rebuild" and self._next_number() % FULL_LIST_EVERY == 0:
            change = replace(
                change, loads=self.loads() | change.loads, lists_all_loads=True
            )
        self._pending.write_note(json.dumps(asdict(change), default=date.isoformat))

    def pending(self) -> Change | None:
        """Return the uncommitted change, if any.

        A partially written entry is ignored, because its change has not affected the table yet.
        """
        try:
            return _parse_change(self._pending.read_note())
        except json.JSONDecodeError:
            return None

    def finish(self) -> None:
        self._pending.move_to(self._note(self._next_number()))

    @property
    def _pending(self) -> Location:
        return self.folder / "pending.json"

    def _note(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"

    def _visitor_list(self, change: Change) -> Location:
        return self.folder / "visitors" / change.id

    def _next_number(self) -> int:
        """Find the next entry number by exponential search, avoiding a directory listing.

        This relies on entries being numbered without gaps.
        """

        def is_unused(number: int) -> bool:
            return not self._note(number).exists()

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_unused
        )

    def _newest_first(self) -> Iterator[Change]:
        numbers = reversed(range(1, self._next_number()))
        return (_parse_change(self._note(number).read_note()) for number in numbers)


def get_changed_dates(changes: Sequence[Change]) -> set[date | None]:
    """Return the partition dates written or emptied by these changes."""
    return {day for change in changes for day in (*change.dates, *change.emptied)}


def parse_dates(texts: Sequence[str | None]) -> list[date | None]:
    return [text and date.fromisoformat(text) for text in texts]


def _parse_change(entry_json: str) -> Change:
    change = Change(**json.loads(entry_json))
    return replace(
        change,
        dates=parse_dates(change.dates),
        emptied=parse_dates(change.emptied),
        loads={
            uri: load and Load(load[0], parse_dates(load[1]))
            for uri, load in change.loads.items()
        },
    )
