"""DuckDB SQL twins of jobs whose result plain SQL can state exactly.

Each ``<name>.sql`` computes the same rows as the Spark job of that name over
views named after the landing tables; it serves as an independent check.
Files named ``current_*`` are shared fragments, spliced in by ``{name}``.
"""

from __future__ import annotations

from importlib import resources

FRAGMENTS = ("current_usable_plan_details", "current_plans", "current_plan_records", "current_latest_disciplines",
             "core_plan_history", "kpi_plan_changes", "core_plan_discipline_links", "core_current_disciplines",
             "core_discipline_editor_links", "dim_units", "dim_editors", "stg_evaluation_tools",
             "current_direction_occurrences", "current_plan_description_elements", "stg_plan_descriptions",
             "plan_version_intervals", "stg_plan_blocks", "current_listed_disciplines",
             "core_discipline_history", "discipline_status_intervals")


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_for(name: str) -> str:
    """The SQL of ``name`` with shared fragments spliced in."""
    text = _raw(name)
    for frag in FRAGMENTS:
        marker = "{" + frag + "}"
        if marker in text:
            body = "\n".join(line for line in sql_for(frag).splitlines() if not line.startswith("--"))
            text = text.replace(marker, body)
    return text


def twins() -> dict[str, str]:
    """Query name -> SQL for every job that has a SQL twin."""
    names = sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
    return {n: sql_for(n) for n in names if not n.startswith("current_")}
