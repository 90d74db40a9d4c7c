"""Column names and the fixed feature list shared by every job.

Values here are part of the data contract of the telemetry tables and of the
feature table, so they are spelled exactly as the columns are named
(including the irregular spellings of some feature names).
"""

from __future__ import annotations

from dataclasses import dataclass

VIN = "vin"
COLLECT = "collectTime"
RECEIVE = "receiveTime"
STATUS = "Status_Code"

# The 19 signals the window features read, in telemetry column order.
SIGNALS = [
    "vehicleSpeed",
    "totalMileage",
    "actGearSt",
    "battSocAct",
    "outsideAmbTemp",
    "accMode",
    "driveMode",
    "rlTyreTemp",
    "rlTyrePressure",
    "rrTyreTemp",
    "rrTyrePressure",
    "flTyreTemp",
    "flTyrePressure",
    "frTyreTemp",
    "frTyrePressure",
    "accPedalActualPosition",
    "longAcceleration",
    "lateralAcceleration",
    "actHSRelHum",
]

# Identity and transport columns the cleaning run drops (vin is kept as the key).
IDENTITY_TRANSPORT = [
    "vehicleSeries",
    "vehicleModel",
    "isAlarm",
    "isIsolate",
    "resendFlag",
    "reportTime",
    "partition_key",
] + [
    f"mSle{kind}Chann{n}"
    for n in range(1, 5)
    for kind in ("ConnectSt", "ConnectTy", "RunningSt", "PacketLossRat")
]

# The 24 columns cleaning drops: the identity/transport ones plus the arrival clock.
CLEAN_DROPPED = IDENTITY_TRANSPORT[:2] + [RECEIVE] + IDENTITY_TRANSPORT[2:]

# Signals passed through untouched besides the 19 windowed ones.
EXTRA_DOUBLES = ["motorTemp", "brakeWearPct"]
EXTRA_TEXT = ["dtcCodes"]

# Columns of a clean telemetry row, in output order (brakeWearPct is empty in
# the stored data and is dropped by the empty-column rule, not by name).
CLEAN_COLUMNS = [VIN, COLLECT] + SIGNALS + ["motorTemp", "dtcCodes"]


@dataclass(frozen=True)
class Feature:
    """One window feature: output column, aggregate kind and source signal."""

    name: str
    kind: str  # avg | max | min | std | distance
    signal: str


def _tyre_features() -> list[Feature]:
    out: list[Feature] = []
    for pos in ("rl", "rr", "fl", "fr"):
        for quantity in ("TyreTemp", "TyrePressure"):
            signal = f"{pos}{quantity}"
            for kind in ("avg", "max", "min"):
                out.append(Feature(f"{kind}_{signal}", kind, signal))
    return out


# The 43 window features, in output order.
FEATURES: list[Feature] = (
    [
        Feature("avg_speed", "avg", "vehicleSpeed"),
        Feature("max_speed", "max", "vehicleSpeed"),
        Feature("std_speed", "std", "vehicleSpeed"),
        Feature("mileage_covered", "distance", "totalMileage"),
        Feature("avg_actGearSt", "avg", "actGearSt"),
        Feature("max_actGearSt", "max", "actGearSt"),
        Feature("std_actGearSt", "std", "actGearSt"),
        Feature("avg_SOC", "avg", "battSocAct"),
        Feature("avg_outsidetem", "avg", "outsideAmbTemp"),
        Feature("avg_accmode", "avg", "accMode"),
        Feature("avg_driveMode", "avg", "driveMode"),
    ]
    + _tyre_features()
    + [
        Feature("avg_accpedalAct", "avg", "accPedalActualPosition"),
        Feature("max_accpedalAct", "max", "accPedalActualPosition"),
        Feature("std_accpedalAct", "std", "accPedalActualPosition"),
        Feature("avg_longAcceleration", "avg", "longAcceleration"),
        Feature("std_longAcceleration", "std", "longAcceleration"),
        Feature("avg_lateralAcceleration", "avg", "lateralAcceleration"),
        Feature("std_lateralAcceleration", "std", "lateralAcceleration"),
        Feature("avg_actHSRelHum", "avg", "actHSRelHum"),
    ]
)

FEATURE_NAMES = [f.name for f in FEATURES]

assert len(FEATURES) == 43
assert len(set(FEATURE_NAMES)) == 43
