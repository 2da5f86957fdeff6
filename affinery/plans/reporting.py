"""Report run results as text and tables. Only single rows and top-k results are collected."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from affinery.operators.rules import (
    best_rule,
    flag_quality_rules,
    format_recommendations,
    rank_readable_rules,
)
from affinery.plans.affinity_job import AffinityRun
from affinery.plans.mining import attempts_table
from affinery.plans.preparation import build_cleaning_report

NO_RULES = "No rule qualifies. Looser quality or pruning thresholds may bring some out."


def render_figures(metrics: Mapping[str, object]) -> str:
    """Render each metric as a `name: value` line."""
    return "\n".join(
        f"{name}: {_render_value(value)}" for name, value in metrics.items()
    )


def render_row(df: DataFrame) -> str:
    """Render a single-row DataFrame as `name: value` lines."""
    return render_figures(df.first().asDict())


def render_top_rules(ranked_rules: DataFrame) -> str:
    """Render the output of `rank_readable_rules` as a numbered list."""
    lines = [
        f"{rule.rank}. Viewers of [{rule.if_items}] also watch [{rule.then_items}]: "
        f"confidence {rule.confidence}, lift {rule.lift}, {rule.support_count:,} viewers"
        for rule in sorted(format_recommendations(ranked_rules).collect())
    ]
    return "\n".join(lines) or NO_RULES


def render_report(run: AffinityRun) -> str:
    """Render the full run report, from input statistics to evaluation metrics."""
    audit = dict(run.audit)
    input_stats = {
        "n_rows": audit.pop("n_rows"),
        "n_cols": len(run.events.columns),
        "n_entities_approx (trimmed ids)": audit.pop("n_entities_approx"),
    }
    attempts = [
        f"{number}. support {model.thresholds.min_support}, "
        f"confidence {model.thresholds.min_confidence}: "
        f"{model.n_itemsets:,} itemsets, {model.n_rules:,} rules"
        for number, model in enumerate(run.attempts, start=1)
    ]
    best = best_rule(run.quality_rules).first()
    mining_times = ", ".join(f"{model.seconds:.1f} s" for model in run.attempts)
    sections = {
        "Input": render_figures(input_stats),
        "Schema": render_figures(dict(run.events.dtypes)),
        "Invalid rows (counters overlap)": render_figures(audit),
        "Cleaning": render_row(_build_run_cleaning_report(run)),
        "Dominant items": _render_value(run.prepared.dominant_items),
        "Mining attempts": "\n".join(attempts),
        "Top rules": render_top_rules(
            rank_readable_rules(run.quality_rules, run.settings.top_k)
        ),
        "Best rule": render_figures(best.asDict()) if best else NO_RULES,
        "Summary": render_row(run.summary),
        "Time": f"{run.seconds:.1f} s in all; mining took {mining_times}",
    }
    return "\n\n".join(f"## {title}\n{body}" for title, body in sections.items())


def save_run(run: AffinityRun, output_dir: str) -> None:
    """Write the run's results as Parquet tables under `output_dir`. Fails if any already exists.

    `summary` is written last, so its presence marks the output as complete.
    """
    tables = {
        "cleaning": _build_run_cleaning_report(run),
        "attempts": attempts_table(run.attempts),
        "itemsets": run.model.itemsets,
        "rules": flag_quality_rules(run.model.rules, run.settings.quality),
        "top_rules": rank_readable_rules(run.quality_rules, run.settings.top_k),
        "predictions": run.predictions(),
        "summary": run.summary,
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")


def _build_run_cleaning_report(run: AffinityRun) -> DataFrame:
    return build_cleaning_report(
        run.prepared.vocabulary, run.prepared.activity, run.audit["n_rows"]
    )


def _render_value(value: object) -> str:
    if value is None or value == []:
        return "none"
    if isinstance(value, list):
        return ", ".join(map(str, value))
    if isinstance(value, float):
        return f"{value:.4f}"
    return f"{value:,}" if isinstance(value, int) else str(value)
