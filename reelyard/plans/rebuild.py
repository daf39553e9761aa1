"""Resumable rebuild job with four stages: schema, load, edit and publish."""

import logging
import time
from collections.abc import Callable
from datetime import datetime

from reelyard.catalogue.publishing import list_views, register_views
from reelyard.edits.script import apply_edit_script
from reelyard.layout.arrangements import write_missing_layouts
from reelyard.plans.loading import create_tables, load_with_validation
from reelyard.sources.store import Draft, Store, Tables

log = logging.getLogger(__name__)

_FINISHED_STAGES_KEY = "finished_stages"


def _publish_views(draft: Draft) -> None:
    write_missing_layouts(draft)
    log.info("Published %s", list_views(draft.spark, register_views(draft)).collect())


STAGES: dict[str, Callable[[Draft, Tables, datetime], object]] = {
    "schema": lambda draft, source_tables, now: create_tables(draft),
    "load": lambda draft, source_tables, now: load_with_validation(
        draft, source_tables
    ),
    "edit": lambda draft, source_tables, now: apply_edit_script(
        source_tables["change_log"], draft, now
    ),
    "publish": lambda draft, source_tables, now: _publish_views(draft),
}


def finished_stages(tables: Tables) -> list[dict]:
    """Return the finished stages of the current rebuild, each with its duration and rows written."""
    return tables.state.get(_FINISHED_STAGES_KEY, [])


def run_stage(store: Store, source_tables: Tables, stage: str, now: datetime) -> Tables:
    """Run one stage, committing its tables and its completion record together.

    All earlier stages must be finished. Later stages are reset to unfinished.
    """
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    draft = store.draft()
    stage_index = list(STAGES).index(stage)
    prior_stages = finished_stages(draft)[:stage_index]
    if len(prior_stages) < stage_index:
        raise ValueError(
            f"Stage {list(STAGES)[len(prior_stages)]!r} must be run before {stage!r}"
        )
    start_time = time.perf_counter()
    try:
        STAGES[stage](draft, source_tables, now)
    except Exception:
        log.error(
            "Stage %s failed after %.1f s", stage, time.perf_counter() - start_time
        )
        raise
    elapsed = time.perf_counter() - start_time
    draft.state[_FINISHED_STAGES_KEY] = [
        *prior_stages,
        {"stage": stage, "seconds": elapsed, "rows": draft.written},
    ]
    target_tables = draft.commit()
    log.info("Stage %s finished in %.1f s and wrote %s", stage, elapsed, draft.written)
    return target_tables


def rebuild(store: Store, source_tables: Tables, now: datetime) -> Tables:
    """Resume from the first unfinished stage, or start over if the last rebuild completed."""
    resume_index = len(finished_stages(store.latest())) % len(STAGES)
    for stage in list(STAGES)[resume_index:]:
        target_tables = run_stage(store, source_tables, stage, now)
    return target_tables
