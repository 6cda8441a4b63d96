"""Metadata and options for a single pipeline run."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from kerbside.functions.times import utc_now
from kerbside.quality.gate import GateMode
from kerbside.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class Run:
    """Context shared by all jobs in a pipeline run.

    Attributes:
        run_id: Groups the recorded check results. Reusing an ID resumes or repeats that run.
        started_at: UTC timestamp written to check results, cleaned rows and new facts.
        gate_mode: Whether failed checks stop the run or are only reported.
        settings: Parameters of the cleaning rules.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=utc_now)
    gate_mode: GateMode = GateMode.REPORT
    settings: Settings = DEFAULTS
