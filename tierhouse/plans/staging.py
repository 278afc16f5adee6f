"""Stage a source's tables and union the entities shared by its variants.

A source such as ``erp`` has variants such as ``erp_east`` and ``erp_west``, whose tables are
named ``<variant>__<entity>``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierhouse.functions.names import ColumnNames, parse_names
from tierhouse.operators.staging import (
    NAME_SEPARATOR,
    stage_source,
    staging_model_name,
    union_model_name,
)
from tierhouse.operators.unions import (
    CASE_INSENSITIVE_COLLATION,
    union_sources,
    union_with_schema_drift,
)
from tierhouse.plans.batch import require_success
from tierhouse.session import run_concurrently
from tierhouse.sources.audit import LoadFailed, LoadRun
from tierhouse.sources.table import MissingTable
from tierhouse.sources.warehouse import Warehouse


class UnionPlan(NamedTuple):
    """The source tables of each union table, and the entities skipped because only one variant has them."""

    unions: dict[str, list[str]]
    skipped: list[str]


@dataclass(frozen=True)
class SourceModels:
    """A variant's tables to stage (all by default) and their naming options. See :func:`staging_model_name`."""

    source: str
    tables: ColumnNames = None
    split: str | None = None
    remove: str | None = None
    suffix: str = ""

    def model_name(self, table: str) -> str:
        return staging_model_name(
            self.source, table.lower(), self.split, self.remove, self.suffix
        )


def _materialize_models(
    warehouse: Warehouse,
    process: str,
    models: Mapping[str, list[str]],
    build: Callable[[list[str]], DataFrame],
) -> list[LoadRun]:
    """Build and write each model from its sources. A failed model is logged and does not stop the others."""

    def write_model(target: str, sources: list[str]) -> LoadRun:
        try:
            with warehouse.audit.record(process, ", ".join(sources), target) as run:
                run.insert_count = warehouse.overwrite_table(target, build(sources))
        except LoadFailed as error:
            return error.run
        return run

    return run_concurrently(
        warehouse.spark, [partial(write_model, *model) for model in models.items()]
    )


def stage_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    model_name: Callable[[str], str] = "stg_{}".format,
    include: Iterable[str] | None = None,
) -> list[LoadRun]:
    """Stage all tables, or only those in ``include``, with lowercase model and column names.

    Tables that map to the same model name are unioned.
    """
    tables_by_model = defaultdict(list)
    for name in tables if include is None else include:
        tables_by_model[model_name(name).lower()].append(name)

    def build_model(names: list[str]) -> DataFrame:
        return union_with_schema_drift(*(stage_source(tables[name]) for name in names))

    runs = _materialize_models(warehouse, "stage_source", tables_by_model, build_model)
    require_success(runs)
    return runs


def plan_unions(base: str, names: Iterable[str]) -> UnionPlan:
    """Group the table names of a source's variants by entity."""
    tables_by_entity = defaultdict(list)
    for name in sorted(names):
        variant, _, entity = name.removeprefix(f"{base}_").partition(NAME_SEPARATOR)
        if name.startswith(f"{base}_") and variant and entity:
            tables_by_entity[entity].append(name)
    shared_entities = {
        entity: tables for entity, tables in tables_by_entity.items() if len(tables) > 1
    }
    unions = {
        union_model_name(base, entity): tables
        for entity, tables in shared_entities.items()
    }
    return UnionPlan(unions, sorted(set(tables_by_entity) - set(shared_entities)))


def build_unions(
    warehouse: Warehouse,
    base: str,
    tables: Mapping[str, DataFrame],
    tag_column: str = "source_system",
    collation: str = CASE_INSENSITIVE_COLLATION,
    dry_run: bool = False,
) -> UnionPlan:
    """Write one table per shared entity, tagged by variant. A dry run only returns the plan.

    If an entity fails, the error is raised only after all the others are written.
    """

    def union_variants(names: list[str]) -> DataFrame:
        dfs = run_concurrently(
            warehouse.spark, [partial(tables.__getitem__, name) for name in names]
        )
        variants = (name[: name.index(NAME_SEPARATOR, len(base) + 1)] for name in names)
        return union_sources(
            dict(zip(variants, map(stage_source, dfs), strict=True)),
            tag_column,
            collation,
        )

    plan = plan_unions(base, tables)
    if not dry_run:
        runs = _materialize_models(
            warehouse, "union_sources", plan.unions, union_variants
        )
        for entity in plan.skipped:
            with warehouse.audit.record(
                "union_sources", None, union_model_name(base, entity)
            ) as run:
                run.cancel(f"only one variant has {entity}")
        require_success(runs)
    return plan


def build_source_models(
    warehouse: Warehouse,
    base: str,
    tables: Mapping[str, DataFrame],
    sources: Sequence[SourceModels],
    tag_column: str = "source_system",
    collation: str = CASE_INSENSITIVE_COLLATION,
    overwrite: bool = False,
) -> UnionPlan:
    """Stage the tables of the given variants of ``base``, then union the entities staged by multiple variants.

    A variant's tables are those named ``<source>__...``. If a listed table is missing, nothing is staged. Without
    ``overwrite``, existing models are skipped, except for unions that depend on a newly staged model.
    """
    model_mappings = []
    for variant in sources:
        variant_tables = [
            name for name in tables if name.startswith(variant.source + NAME_SEPARATOR)
        ]
        if missing := set(parse_names(variant.tables)) - set(variant_tables):
            raise MissingTable(
                f"{variant.source} has no table {', '.join(sorted(missing))}"
            )
        model_mappings.append(
            {
                name: variant.model_name(name)
                for name in parse_names(variant.tables) or variant_tables
            }
        )
    existing_models, newly_staged = (
        set() if overwrite else set(warehouse.list_tables())
    ), set()
    for models in model_mappings:
        to_stage = [
            name for name, model in models.items() if model not in existing_models
        ]
        newly_staged |= {
            run.target_object.removeprefix("stg_")
            for run in stage_tables(warehouse, tables, models.get, to_stage)
        }
        existing_models |= set() if overwrite else set(models.values())

    staged_names = [
        name.removeprefix("stg_") for name in warehouse.list_tables(f"stg_{base}_")
    ]
    plan = plan_unions(base, staged_names)
    up_to_date = [
        names
        for model, names in plan.unions.items()
        if model in existing_models and newly_staged.isdisjoint(names)
    ]
    pending = set(staged_names).difference(*up_to_date)
    build_unions(
        warehouse,
        base,
        {name: warehouse.read(f"stg_{name}") for name in pending},
        tag_column,
        collation,
    )
    return plan
