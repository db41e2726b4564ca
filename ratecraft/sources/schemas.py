"""Explicit schemas of the raw input tables; no schema is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _DT, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # motor-insurance pricing
    "policy": _schema(
        ("IDpol", _L), ("ClaimNb", _I), ("Exposure", _D), ("Area", _S), ("VehPower", _I),
        ("VehAge", _I), ("DrivAge", _I), ("BonusMalus", _I), ("VehBrand", _S), ("VehGas", _S),
        ("Density", _I), ("Region", _S),
    ),
    "claim": _schema(("IDpol", _L), ("ClaimAmount", _D)),
    "policy_prediction": _schema(("IDpol", _L), ("model", _S), ("pred", _D)),
    "fold_score": _schema(
        ("experiment", _S), ("model", _S), ("feature_set", _S), ("fold", _I), ("metric", _S), ("value", _D),
    ),
    # store demand forecasting
    "store_sales": _schema(
        ("id", _L), ("date", _DT), ("store_nbr", _L), ("family", _S), ("sales", _D), ("onpromotion", _I),
    ),
    "store_sales_future": _schema(
        ("id", _L), ("date", _DT), ("store_nbr", _L), ("family", _S), ("onpromotion", _I),
    ),
    "store_info": _schema(("store_nbr", _L), ("city", _S), ("state", _S), ("type", _S), ("cluster", _I)),
    "store_traffic": _schema(("date", _DT), ("store_nbr", _L), ("transactions", _I)),
    "oil_price": _schema(("date", _DT), ("dcoilwtico", _D)),
    "holiday_events": _schema(
        ("date", _DT), ("type", _S), ("locale", _S), ("locale_name", _S), ("description", _S), ("transferred", _B),
    ),
    "demand_forecast": _schema(
        ("feature_set", _S), ("origin", _DT), ("date", _DT), ("horizon_offset", _I), ("store_nbr", _L),
        ("family", _S), ("pred", _D), ("q10", _D), ("q50", _D), ("q90", _D),
    ),
}
