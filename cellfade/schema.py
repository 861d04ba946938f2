"""Readout column names and the histogram definitions for the bin columns."""

from dataclasses import dataclass

READOUT_ID = "readout_id_encrypted"
VEHICLE = "van"
TARGET = "speicher_soh_pct"
ORIGIN = "origin"
ROW_LABEL = "col_names"

FIT_ERRORS = ("mse", "mape")
PEAK_PARAMETERS = ("amp", "mean", "sigma", "alpha")


@dataclass(frozen=True)
class Grid:
    """The axis of a histogram.

    ``pad_step`` is the distance from each outer bin centre to the zero padding at that end, and
    ``search_width`` is the maximum offset of a fitted peak from its bin centre.
    """

    name: str
    centres: tuple[float, ...]
    pad_step: float
    search_width: float

    @property
    def n_bins(self) -> int:
        """The number of bins."""
        return len(self.centres)

    @property
    def bins(self) -> range:
        """The 1-based bin numbers."""
        return range(1, self.n_bins + 1)

    @property
    def padded_centres(self) -> tuple[float, ...]:
        """The bin centres, including the zero-padding positions at both ends."""
        return (
            self.centres[0] - self.pad_step,
            *self.centres,
            self.centres[-1] + self.pad_step,
        )


# Bin centres for state of charge (%), temperature (degrees Celsius) and charge or discharge range.
SOC = Grid("soc", (5, 15, 25, 35, 45, 55, 65, 75, 85, 95), pad_step=10, search_width=5)
TEMPERATURE = Grid(
    "temperature", (-7.5, 10, 30, 47.5, 62.5, 80), pad_step=10, search_width=5
)
RANGE = Grid(
    "range", (0.55, 1.65, 2.75, 4.4, 6.6, 8.8, 10), pad_step=0.5, search_width=0.5
)
GRIDS = (SOC, TEMPERATURE, RANGE)
MAX_BINS = max(grid.n_bins for grid in GRIDS)


@dataclass(frozen=True)
class Family:
    """One histogram of a readout. ``pattern`` is the column name template, formatted with the bin number."""

    name: str
    grid: Grid
    pattern: str

    @property
    def columns(self) -> tuple[str, ...]:
        """Names of the family's bin columns, in bin order."""
        return tuple(self.pattern.format(bin_no) for bin_no in self.grid.bins)

    @property
    def parameters(self) -> tuple[str, ...]:
        """Names of the family's fit errors and peak parameters, in the order of the fitted array."""
        peak_params = (
            f"{name}_{bin_no}" for bin_no in self.grid.bins for name in PEAK_PARAMETERS
        )
        return tuple(f"{self.name}_{suffix}" for suffix in (*FIT_ERRORS, *peak_params))


def joint_column(soc_bin: int | str, temperature_bin: int | str) -> str:
    """Return the column name for the seconds spent in one joint state-of-charge and temperature bin."""
    return f"dauer_soc_{soc_bin}_temperatur_{temperature_bin}_s"


SOC_TIME = Family("pars_dauer_soc", SOC, "dauer_soc_{}_s")
SOC_TIME_BY_TEMPERATURE = tuple(
    Family(f"pars_dauer_soc_temp{k}", SOC, joint_column("{}", k))
    for k in TEMPERATURE.bins
)
TEMPERATURE_TIME_BY_SOC = tuple(
    Family(f"pars_dauer_temp_soc{k}", TEMPERATURE, joint_column(k, "{}"))
    for k in SOC.bins
)
TEMPERATURE_TIME = Family("pars_dauer_temp", TEMPERATURE, "dauer_temperatur_{}_s")
CHARGE_COUNT = Family("pars_zaehler_ladung", RANGE, "zaehler_ladungsbereich_{}_n")
DISCHARGE_COUNT = Family(
    "pars_zaehler_entladung", RANGE, "zaehler_entladungsbereich_{}_n"
)
CHARGE_AH = Family(
    "pars_ladung_temp", TEMPERATURE, "ladungszaehler_temperaturbereich_{}_ah"
)
DISCHARGE_AH = Family(
    "pars_entladung_temp", TEMPERATURE, "entladungszaehler_temperaturbereich_{}_ah"
)

FAMILIES = (
    SOC_TIME,
    *SOC_TIME_BY_TEMPERATURE,
    *TEMPERATURE_TIME_BY_SOC,
    TEMPERATURE_TIME,
    CHARGE_COUNT,
    DISCHARGE_COUNT,
    CHARGE_AH,
    DISCHARGE_AH,
)

JOINT_COLUMNS = tuple(
    joint_column(soc, temp) for soc in SOC.bins for temp in TEMPERATURE.bins
)

# Bin columns in table order, grouped by counter.
BLOCKS = {
    "soc": SOC_TIME.columns,
    "soc_temp": JOINT_COLUMNS,
    "temp": TEMPERATURE_TIME.columns,
    "charge_count": CHARGE_COUNT.columns,
    "discharge_count": DISCHARGE_COUNT.columns,
    "charge_ah": CHARGE_AH.columns,
    "discharge_ah": DISCHARGE_AH.columns,
}
BIN_COLUMNS = tuple(column for block in BLOCKS.values() for column in block)
SHAPE_PARAMETERS = tuple(name for family in FAMILIES for name in family.parameters)
