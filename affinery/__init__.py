"""Affinery: association rule mining and item recommendations from interaction logs."""

from affinery.plans.affinity_job import AffinityRun, run_affinity_job, run_csv_job
from affinery.plans.reporting import render_report, save_run
from affinery.session import build_session
from affinery.settings import (
    JobSettings,
    Pruning,
    Quality,
    Split,
    Thresholds,
    Validation,
)
from affinery.sources.checkpoints import scratch_scope

__all__ = [
    "AffinityRun",
    "JobSettings",
    "Pruning",
    "Quality",
    "Split",
    "Thresholds",
    "Validation",
    "build_session",
    "render_report",
    "run_affinity_job",
    "run_csv_job",
    "save_run",
    "scratch_scope",
]
