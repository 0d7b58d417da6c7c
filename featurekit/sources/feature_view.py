"""Feature views and services: declared, typed slices of feature tables.

A view names its entity keys, timestamp field, typed fields and expiry.
``read_feature_view`` turns any DataFrame holding the view's source rows into
the view's declared columns and types; a service is a named list of views
whose features are retrieved together.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureView:
    name: str
    keys: tuple[str, ...]
    timestamp_field: str
    fields: tuple[tuple[str, str], ...]
    ttl: dt.timedelta | None = None

    @property
    def feature_names(self) -> list[str]:
        return [name for name, _ in self.fields]


@dataclass(frozen=True)
class FeatureService:
    name: str
    views: tuple[FeatureView, ...]

    def feature_refs(self) -> list[str]:
        """``view:feature`` references of every feature in the service."""
        return [f"{v.name}:{f}" for v in self.views for f in v.feature_names]


# The loan view: seven single-precision numbers and one label per loan.
LOAN_VIEW = FeatureView(
    name="base_customer_features",
    keys=("loan_id",),
    timestamp_field="event_timestamp",
    fields=(
        ("loan_amount", "float"),
        ("funded_amount", "float"),
        ("annual_income", "float"),
        ("dti", "float"),
        ("int_rate_pct", "float"),
        ("revol_util_pct", "float"),
        ("fico_avg", "float"),
        ("fico_band", "string"),
    ),
    ttl=dt.timedelta(days=365),
)

# The state view: the month's reject count per applicant state.
STATE_VIEW = FeatureView(
    name="geo_aggregates_monthly",
    keys=("state",),
    timestamp_field="event_timestamp",
    fields=(("state_rejects_in_month", "bigint"),),
    ttl=dt.timedelta(days=365),
)

LOAN_SERVICE = FeatureService(name="loan_service", views=(LOAN_VIEW, STATE_VIEW))


def read_feature_view(view: FeatureView, source: DataFrame) -> DataFrame:
    """Keys, timestamp and declared fields of ``source`` at declared types."""
    return source.select(
        *view.keys,
        view.timestamp_field,
        *[F.col(name).cast(kind).alias(name) for name, kind in view.fields],
    )
