"""The five rental feeds. Each is delivered as a full snapshot per ``load_date``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_divide

from tierhouse.operators.joins import lookup_join
from tierhouse.operators.watermarks import get_high_watermark, get_snapshot_at
from tierhouse.sources.inputs import read_input

UNIT_KEY = "building_availability_id"
PERIOD_KEY = [UNIT_KEY, "period_id"]

NATURAL_KEYS = {
    "availability_periods": PERIOD_KEY,
    "availability_history": [*PERIOD_KEY, "from_date"],
    "rental_units": ["unit_id"],
    "comp_portfolio": ["comp_id", "subject_id"],
    "rental_properties": ["property_id"],
}

# A unit counts as leased up until this many days after it left the market.
LEASED_UP_DAYS = 30
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Feeds:
    """Accessors for the rental feeds. Feeds are loaded lazily by name, so unused ones need not exist."""

    open: Callable[[str], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> Feeds:
        return cls(cache(partial(read_input, spark, input_dir)))

    @property
    def periods(self) -> DataFrame:
        """Availability periods: one row for each time a unit was on the market."""
        return self.open("availability_periods")

    @property
    def history(self) -> DataFrame:
        """Price history: one row per asking-price interval within an availability period."""
        return self.open("availability_history")

    @property
    def units(self) -> DataFrame:
        return self.open("rental_units")

    @property
    def portfolio(self) -> DataFrame:
        """Mapping from comparable properties (comps) to their subject properties."""
        return self.open("comp_portfolio")

    @property
    def properties(self) -> DataFrame:
        return self.open("rental_properties")

    def at(self, load_date: date | None) -> Feeds:
        """Return the snapshot of every feed at ``load_date``."""
        return Feeds(cache(lambda name: get_snapshot_at(self.open(name), load_date)))

    def at_latest_of(self, reference_df: DataFrame) -> Feeds:
        """Pin every feed to the latest load date of ``reference_df``, even if it has newer snapshots."""
        return self.at(get_high_watermark(reference_df))


def get_unit_attributes(
    units: DataFrame, *columns: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return the maximum of each column per unit and ``by`` group, with ``unit_id`` renamed to ``UNIT_KEY``."""
    return units.groupBy(col("unit_id").alias(UNIT_KEY), *by).agg(
        *(F.max(name).alias(name) for name in columns)
    )


def with_location(df: DataFrame, snapshot: Feeds, location_col: str) -> DataFrame:
    """Add the ``city`` or ``state`` of each row's unit, defaulting to ``Unknown``."""
    property_locations = snapshot.properties.groupBy("property_id").agg(
        F.max(location_col).alias(location_col)
    )
    unit_locations = lookup_join(
        get_unit_attributes(snapshot.units, "property_id"),
        property_locations,
        ["property_id"],
        "inner",
    )
    return lookup_join(
        df, unit_locations.select(UNIT_KEY, location_col), [UNIT_KEY]
    ).fillna({location_col: UNKNOWN})


def asking_price() -> Column:
    return coalesce("price", "max_price")


def effective_price() -> Column:
    return coalesce("effective_price", "max_effective_price")


def per_sqft(price: Column) -> Column:
    """Return the price per square foot, rounded half up to cents, or null if ``sqft`` is zero or null."""
    return try_divide(price, "sqft").cast("decimal(10,2)")


def leased_up() -> Column:
    """Flag periods that ended at most ``LEASED_UP_DAYS`` before the load date, including future exits."""
    return expr(f"(datediff(load_date, exit_market) <= {LEASED_UP_DAYS}) IS TRUE")


def is_vacant() -> Column:
    """Flag rows where the unit was still on the market at the end of the price interval."""
    return expr("(exit_market IS NULL OR exit_market > to_date) IS TRUE")
