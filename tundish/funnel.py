"""Acquisition funnel definition: the ordered steps and their columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = ("partner_id", "channel", "country", "device")

# Snapshot date of the journey export. Later events are not included.
EXPORT_DATE = date(2025, 12, 31)


@dataclass(frozen=True)
class Step:
    """A single funnel step.

    ``name`` is its type in the hit log, ``flag`` and ``date`` are its journey columns, ``stage``
    is the label for visitors who reached it, and ``volume`` is the column name for their count.
    """

    name: str
    flag: str
    date: str
    stage: str
    volume: str


@dataclass(frozen=True)
class Transition:
    """A transition from the step at index ``depth`` to the next step."""

    depth: int
    source: Step
    target: Step

    @property
    def name(self) -> str:
        return f"{self.source.name}_to_{self.target.name}"

    @property
    def gap(self) -> str:
        """Name of the journey column holding this transition's duration in days."""
        return f"time_to_{self.target.name}_days"


@dataclass(frozen=True)
class Funnel:
    """A sequence of two or more steps, from which reports derive expressions and column names."""

    steps: tuple[Step, ...]

    def __post_init__(self) -> None:
        if len(self.steps) < 2:
            raise ValueError("a funnel needs at least two steps")

    @property
    def entry(self) -> Step:
        return self.steps[0]

    @property
    def goal(self) -> Step:
        return self.steps[-1]

    @property
    def later_steps(self) -> tuple[Step, ...]:
        return self.steps[1:]

    @property
    def flags(self) -> list[str]:
        return [step.flag for step in self.steps]

    @property
    def dates(self) -> list[str]:
        return [step.date for step in self.steps]

    @property
    def hit_types(self) -> list[str]:
        return [step.name for step in self.steps]

    @property
    def transitions(self) -> list[Transition]:
        return [
            Transition(depth, *pair) for depth, pair in enumerate(pairwise(self.steps))
        ]

    def depth(self) -> Column:
        """Return the index of the last step with a true flag, even if earlier steps were skipped."""
        last_transition, *earlier_transitions = reversed(self.transitions)
        depth = F.when(F.col(last_transition.target.flag), last_transition.depth + 1)
        for transition in earlier_transitions:
            depth = depth.when(F.col(transition.target.flag), transition.depth + 1)
        return depth.otherwise(0)

    def hit_depth(self) -> Column:
        """Map ``hit_type`` to its step index, or null for non-funnel hits."""
        return _map_values(F.col("hit_type"), self.hit_types, range(len(self.steps)))

    def stage(self, depth: Column) -> Column:
        """Return the stage label for the step at ``depth``."""
        return _map_values(
            depth, range(len(self.steps)), [step.stage for step in self.steps]
        )

    def exit_step(self, depth: Column) -> Column:
        """Return the drop-off transition for a visitor at ``depth``, or null at the final step."""
        names = [transition.name for transition in self.transitions]
        return _map_values(depth, range(len(names)), names)

    def step_counts(self) -> list[Column]:
        """Build aggregates that count the flagged rows for each step after the first."""
        return [F.count_if(step.flag).alias(step.volume) for step in self.later_steps]

    def full_journey_days(self) -> Column:
        """Sum a completed journey's transition durations in days, returning null if any is null."""
        first, *rest = (F.col(transition.gap) for transition in self.transitions)
        return F.when(F.col(self.goal.flag), sum(rest, first))


def _map_values(column: Column, keys: Sequence, values: Sequence) -> Column:
    mapped = F.when(column == keys[0], values[0])
    for key, value in zip(keys[1:], values[1:]):
        mapped = mapped.when(column == key, value)
    return mapped


FUNNEL = Funnel(
    (
        Step("visit", "visited", "landing_date", "visited", "visitors"),
        Step("signup", "signed_up", "signup_date", "signed_up", "signups"),
        Step("trial", "started_trial", "trial_date", "trialing", "trials"),
        Step("paid", "converted_paid", "paid_date", "converted", "paid"),
    )
)
