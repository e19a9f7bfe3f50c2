"""Table migration states and the renames that transition between them.

Spark's catalog has no transactions. The steps are ordered so that the original rows always exist under
one of two names and an interruption between any two statements can be detected from the catalog alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from shardshift.errors import PlanValidationError
from shardshift.sources.warehouse import TableMetadata, Layout, Table

# Set on a replacement until its backup is dropped. Only replacements with this property are truncated or dropped.
UNFINISHED_PROPERTY = "shardshift.unfinished_copy_of"


class State(StrEnum):
    READY = "ready"
    HALF_DONE = "phase1_done"
    COMPLETE = "complete"


@dataclass(frozen=True)
class TableMove:
    """A table being migrated and the backup that holds its original rows during the copy."""

    table: Table
    backup: Table

    def state(self) -> State:
        """Detect the state from the catalog. Raise ``PlanValidationError`` if no run could have produced it."""
        metadata = self.table.describe()
        if metadata and metadata.is_view:
            raise PlanValidationError(f"{self.table} is a view, not a table")
        if self.backup.exists():
            if _is_unfinished(metadata or self._shell.describe()):
                return State.HALF_DONE
            if metadata:
                raise PlanValidationError(
                    f"The backup name of {self.table} is taken by {self.backup}"
                )
            raise PlanValidationError(
                f"{self.table} is gone, but its backup {self.backup} is still there"
            )
        if metadata is None:
            raise PlanValidationError(f"There is no table {self.table}")
        return State.COMPLETE if metadata.layout else State.READY

    def source(self, state: State) -> Table:
        """Return the table that holds the complete data in the given state."""
        return self.backup if state == State.HALF_DONE else self.table

    def layout(self) -> Layout | None:
        """Return the layout of the table or its unfinished replacement, or None in the ``READY`` state."""
        return (self.table.describe() or self._shell.describe()).layout

    def swap_in_replacement(self, layout: Layout) -> None:
        """Rename the original to the backup name and swap in an empty table (``READY`` to ``HALF_DONE``)."""
        self.discard_shell()
        self.table.create_like(
            self._shell, layout, {UNFINISHED_PROPERTY: str(self.backup)}
        )
        self.table.rename_to(self.backup)
        self._shell.rename_to(self.table)

    def empty_replacement(self) -> None:
        """Truncate the replacement of a ``HALF_DONE`` table, first completing the swap if it was interrupted."""
        if not self.table.exists():
            self._shell.rename_to(self.table)
        self.table.truncate()

    def drop_backup(self) -> None:
        """Drop the backup (``HALF_DONE`` to ``COMPLETE``), or finish an interrupted drop."""
        if _is_unfinished(self.table.describe()):
            self.backup.drop()
            self.table.unset_property(UNFINISHED_PROPERTY)

    def restore(self) -> None:
        """Rename the backup to the original name and drop the replacement (``HALF_DONE`` to ``READY``)."""
        if self.table.exists():
            self.table.rename_to(self._shell)
        self.backup.rename_to(self.table)
        self.discard_shell()

    def discard_shell(self) -> None:
        """Drop any staging table that an interrupted swap or restore left behind for a ``READY`` table."""
        if _is_unfinished(self._shell.describe()):
            self._shell.drop()

    @property
    def _shell(self) -> Table:
        """The staging table: the replacement under its temporary name during a swap or restore."""
        return self.table.sibling(f"{self.backup.name}_shell")


def derive_batch_state(states: Mapping[str, State]) -> State:
    """Derive the overall state of a run from its table states, given in load order.

    Tables are migrated sequentially, so in an interrupted run all ``READY`` tables follow the ``HALF_DONE`` one.
    Any other order cannot have come from this plan and raises ``PlanValidationError``.
    """
    pending = [state for state in states.values() if state != State.COMPLETE]
    if not pending:
        return State.COMPLETE
    if (
        State.READY in pending
        and State.HALF_DONE in pending[pending.index(State.READY) :]
    ):
        state_summary = ", ".join(f"{name}: {state}" for name, state in states.items())
        raise PlanValidationError(
            f"The tables' states do not fit one interrupted run ({state_summary})"
        )
    return pending[0]


def _is_unfinished(metadata: TableMetadata | None) -> bool:
    return metadata is not None and UNFINISHED_PROPERTY in metadata.properties
