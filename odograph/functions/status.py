"""Column expressions for vehicle operating state and alarms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.thresholds import LOW_FUEL_PCT, OVERSPEED_KMH

# Operating states and alarm labels, as displayed in the control centre.
MOVING = "en ruta"
STOPPED = "detenido"
CRITICAL_LABEL = "CRÍTICO: Bajo Combustible & Exceso de Velocidad"
LOW_FUEL_LABEL = "ALERTA: Bajo Combustible (<15%)"
OVERSPEED_LABEL = "PELIGRO: Exceso de Velocidad (>80 km/h)"
NO_SIGNAL_LABEL = "ALERTA: Pérdida de Señal GPS"
NORMAL_LABEL = "Operación Normal"


def operational_state() -> Column:
    """Return `MOVING` above 0 km/h, else `STOPPED`, including for null or negative speeds."""
    return F.when(F.col("speed") > 0, MOVING).otherwise(STOPPED)


def has_low_fuel(threshold_pct: float = LOW_FUEL_PCT) -> Column:
    """Check whether the fuel level is strictly below `threshold_pct`; false if it is null."""
    return F.coalesce(F.col("fuel_level") < threshold_pct, F.lit(False))


def is_speeding(threshold_kmh: float = OVERSPEED_KMH) -> Column:
    """Check whether the speed is strictly above `threshold_kmh`; false if it is null."""
    return F.coalesce(F.col("speed") > threshold_kmh, F.lit(False))


def alarm_status_details() -> Column:
    """Return the highest-priority label for the three alarm flags, treating null as false."""
    low_fuel = F.col("has_low_fuel_alarm")
    overspeed = F.col("has_overspeed_alarm")
    return (
        F.when(low_fuel & overspeed, CRITICAL_LABEL)
        .when(low_fuel, LOW_FUEL_LABEL)
        .when(overspeed, OVERSPEED_LABEL)
        .when(F.col("has_no_signal_alarm"), NO_SIGNAL_LABEL)
        .otherwise(NORMAL_LABEL)
    )
