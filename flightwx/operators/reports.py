"""Availability reports: class counts and flyable shares per sector, calendar month and UTC hour.

A scenario is data: the rows it labels, its class list and its ok column.
One aggregation serves every scenario; it pools all years and weights each
labelled row once. Aggregations are hash aggregates with map-side partial
combine, so a sector holding most rows still reduces in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx.operators.labels import IFR_SCENARIOS, lookup_vfr_label
from flightwx.sources.config import VFR_KEYS

VFR_CLASSES = (
    "DAY_HEMS_VFR",
    "DAY_BELOW_VFR",
    "DAY_VFR500",
    "NIGHT_HEMS_VFR",
    "NIGHT_BELOW_VFR",
    "NIGHT_VFR_HEMS_FEW_CLOUD",
)
IFR0_CLASSES = (
    "DAY_HEMS_VFR",
    "DAY_VFR500",
    "NIGHT_HEMS_VFR",
    "NIGHT_VFR_HEMS_FEW_CLOUD",
    "DAY_HEMS_IFR",
    "NIGHT_HEMS_IFR",
    "DAY_BELOW_IFR",
    "DAY_IFR_ICING",
    "DAY_IFR_NO_ALTERNATE",
    "DAY_IFR_NO_CLOUD_BREAK",
    "NIGHT_BELOW_IFR",
    "NIGHT_IFR_ICING",
    "NIGHT_IFR_NO_ALTERNATE",
    "NIGHT_IFR_NO_CLOUD_BREAK",
)
IFR3_CLASSES = (
    "DAY_HEMS_VFR",
    "DAY_VFR500",
    "NIGHT_HEMS_VFR",
    "DAY_HEMS_IFR_APCH",
    "DAY_HEMS_IFR_CLOUD_BREAK",
    "NIGHT_HEMS_IFR_CLOUD_BREAK",
    "NIGHT_HEMS_IFR_APCH",
    "DAY_BELOW_IFR",
    "DAY_IFR_ICING",
    "DAY_IFR_NO_ALTERNATE",
    "DAY_IFR_NO_CLOUD_BREAK",
    "NIGHT_BELOW_IFR",
    "NIGHT_IFR_ICING",
    "NIGHT_IFR_NO_ALTERNATE",
    "NIGHT_IFR_NO_CLOUD_BREAK",
)

# The sixteen classes every scenario is aligned to when reports are combined.
COMBINED_CLASSES = (
    "DAY_HEMS_VFR",
    "DAY_BELOW_MIN",
    "DAY_VFR500",
    "DAY_HEMS_IFR_CLOUD_BREAK",
    "DAY_HEMS_IFR_APCH",
    "DAY_IFR_ICING",
    "DAY_IFR_NO_ALTERNATE",
    "DAY_IFR_NO_CLOUD_BREAK",
    "NIGHT_HEMS_VFR",
    "NIGHT_BELOW_MIN",
    "NIGHT_VFR_HEMS_FEW_CLOUD",
    "NIGHT_HEMS_IFR_CLOUD_BREAK",
    "NIGHT_HEMS_IFR_APCH",
    "NIGHT_IFR_ICING",
    "NIGHT_IFR_NO_ALTERNATE",
    "NIGHT_IFR_NO_CLOUD_BREAK",
)

# Finnish month names, January to December, as the combined availability tables show them.
MONTH_NAMES = ("tammi", "helmi", "maalis", "huhti", "touko", "kesä", "heinä", "elo", "syys", "loka", "marras", "joulu")

# Classes that explain a lost flight.
LOSS_SUFFIXES = ("BELOW_MIN", "IFR_ICING", "IFR_NO_ALTERNATE", "IFR_NO_CLOUD_BREAK")
LOSS_EXTRA = ("NIGHT_VFR_HEMS_FEW_CLOUD",)

CELL = ["sector", "month", "hour"]


def class_report(
    rows: DataFrame,
    classes,
    label: str = "vfr_label",
    ok: str = "vfr_ok",
    ok_name: str = "VFR_OK",
    prefix: str = "",
    by=("sector", "month", "hour"),
) -> DataFrame:
    """Class counts per cell; ``n`` counts every row, unlabelled ones too.

    ``n_<ok_name>`` sums the ok column (NULL when every row is unlabelled) and
    ``<ok_name>`` is its share of ``n``.
    """
    lab = F.col(label)
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(lab == c).alias(f"{prefix}{c}") for c in classes],
        F.sum(F.col(ok)).cast("bigint").alias(f"n_{ok_name}"),
    )
    return agg.withColumn(ok_name, F.col(f"n_{ok_name}") / F.col("n"))


def vfr_report(decisions: DataFrame) -> DataFrame:
    return class_report(decisions, VFR_CLASSES)


def onscene_report(onscene: DataFrame) -> DataFrame:
    return class_report(onscene, VFR_CLASSES, prefix="s_")


def with_month_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.month("time")).withColumn("hour", F.hour("time"))


def ifr0_report(labelled: DataFrame) -> DataFrame:
    rows = with_month_hour(labelled.filter(F.col("scenario") == "IFR0"))
    return class_report(rows, IFR0_CLASSES, label="label", ok="hems_ok", ok_name="HEMS_OK")


def ifr3_report(labelled: DataFrame, scenarios=("IFR3", "IFR3.1", "IFR3.2")) -> DataFrame:
    rows = with_month_hour(labelled.filter(F.col("scenario").isin(*scenarios)))
    return class_report(
        rows, IFR3_CLASSES, label="label", ok="hems_ok", ok_name="HEMS_OK", by=("scenario", "sector", "month", "hour")
    )


def label_counts(labelled: DataFrame) -> DataFrame:
    """Rows per scenario, sector, month, hour and label (NULL for unlabelled rows)."""
    rows = with_month_hour(labelled)
    return rows.groupBy("scenario", "sector", "month", "hour", "label").agg(F.count(F.lit(1)).alias("n"))


def flag_code(c: Column) -> Column:
    """A flag as 1 or 0, NULL shown as -999 (for combination listings)."""
    return F.coalesce(c.cast("int"), F.lit(-999))


def vfr_combinations(decisions: DataFrame) -> DataFrame:
    """How often each combination of the five sector flags and night occurs, over all sectors."""
    keys = [*VFR_KEYS, "night"]
    return decisions.groupBy(*[flag_code(F.col(k)).alias(k) for k in keys]).agg(F.count(F.lit(1)).alias("n"))


def ifr_combinations(criteria: DataFrame, scenarios=IFR_SCENARIOS) -> DataFrame:
    """How often each decision key occurs per scenario; keys a scenario does not use are NULL."""
    from flightwx.sources.config import IFR_FLAGS

    rows = criteria.select("*", F.explode(F.array(*[F.lit(s) for s in scenarios])).alias("scenario"))
    scenario = F.col("scenario")
    cols = [F.coalesce(F.col("vfr_label"), F.lit("-999")).alias("vfr_label")]
    for f in IFR_FLAGS:
        users = [s for s, keys in scenarios.items() if f in keys]
        cols.append(F.when(scenario.isin(*users), flag_code(F.col(f))).alias(f) if users else F.lit(None).cast("int").alias(f))
    cols.append(flag_code(F.col("night")).alias("night"))
    return rows.groupBy(scenario, *cols).agg(F.count(F.lit(1)).alias("n"))


def criteria_by_month_hour(decisions: DataFrame, night: str = "night") -> DataFrame:
    """Flag combinations counted per sector, month and hour (NULL is its own value)."""
    return decisions.groupBy(*CELL, *VFR_KEYS, night).agg(F.count(F.lit(1)).alias("n"))


def label_shares(counts: DataFrame, rules: DataFrame, scheme: str = "VFR0", night: str = "night") -> DataFrame:
    """Label combination counts and give each class's count and share per cell.

    Combinations with a NULL key or no matching rule are dropped, so the
    class counts sum to ``n``.
    """
    key = F.col(night).cast("int")
    labelled = lookup_vfr_label(counts, rules, scheme, night_key=key).filter(F.col("vfr_label").isNotNull())
    agg = labelled.groupBy(*CELL).agg(
        F.sum("n").cast("bigint").alias("n"),
        *[F.sum(F.when(F.col("vfr_label") == c, F.col("n")).otherwise(0)).cast("bigint").alias(f"n_{c}") for c in VFR_CLASSES],
        F.sum(F.when(F.col("vfr_ok") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("n_VFR_OK"),
    )
    return agg.select(
        *CELL,
        "n",
        *[f"n_{c}" for c in VFR_CLASSES],
        *[(F.col(f"n_{c}") / F.col("n")).alias(c) for c in VFR_CLASSES],
        "n_VFR_OK",
        (F.col("n_VFR_OK") / F.col("n")).alias("VFR_OK"),
    )


def availability_matrix(report: DataFrame, measure: str = "VFR_OK") -> DataFrame:
    """One row per sector, one ``MM_HH`` column per month and hour; cells without data stay NULL."""
    cells = [f"{m:02d}_{h:02d}" for m in range(1, 13) for h in range(24)]
    keyed = report.select("sector", F.format_string("%02d_%02d", "month", "hour").alias("t"), F.col(measure).alias("v"))
    return keyed.groupBy("sector").pivot("t", cells).agg(F.first("v"))


def _aligned(report: DataFrame, scenario: str, renames: dict[str, str], ok_name: str) -> DataFrame:
    have = set(report.columns)
    cols = [F.lit(scenario).alias("scenario"), "sector", "month", "hour", "n"]
    for c in COMBINED_CLASSES:
        source = next((src for src, dst in renames.items() if dst == c and src in have), c if c in have else None)
        cols.append((F.col(source) if source else F.lit(0)).cast("bigint").alias(c))
    cols += [F.col(f"n_{ok_name}").cast("bigint").alias("n_HEMS_OK"), F.col(ok_name).cast("double").alias("HEMS_OK")]
    return report.select(*cols)


def combine_scenarios_wide(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack scenario reports on the sixteen combined classes.

    ``reports`` maps scenario name to its report: VFR reports (with
    ``VFR_OK``; an on-scene report's ``s_`` prefix is stripped), and IFR
    reports with ``HEMS_OK`` (IFR3 family carrying a ``scenario`` column is
    filtered by name). Below-minima classes become ``*_BELOW_MIN``; IFR0's
    ``*_HEMS_IFR`` becomes ``*_HEMS_IFR_CLOUD_BREAK``; absent classes are 0.
    """
    parts = []
    for name, report in reports.items():
        if "scenario" in report.columns:
            report = report.filter(F.col("scenario") == name).drop("scenario")
        report = report.select(*[F.col(c).alias(c[2:] if c.startswith("s_") else c) for c in report.columns])
        renames = {}
        for day in ("DAY", "NIGHT"):
            renames[f"{day}_BELOW_VFR"] = f"{day}_BELOW_MIN"
            renames[f"{day}_BELOW_IFR"] = f"{day}_BELOW_MIN"
            if name == "IFR0":
                renames[f"{day}_HEMS_IFR"] = f"{day}_HEMS_IFR_CLOUD_BREAK"
        ok_name = "VFR_OK" if "VFR_OK" in report.columns else "HEMS_OK"
        parts.append(_aligned(report, name, renames, ok_name))
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.unionByName(p)
    day = [c for c in COMBINED_CLASSES if c.startswith("DAY_")]
    night = [c for c in COMBINED_CLASSES if c.startswith("NIGHT_")]
    month_txt = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("month"))
    return wide.select(
        "scenario",
        F.substring("sector", 1, 4).alias("base"),
        "sector",
        "month",
        month_txt.alias("month_txt"),
        "hour",
        "n",
        sum((F.col(c) for c in day), F.lit(0)).cast("bigint").alias("n_DAY"),
        sum((F.col(c) for c in night), F.lit(0)).cast("bigint").alias("n_NIGHT"),
        *COMBINED_CLASSES,
        "n_HEMS_OK",
        "HEMS_OK",
    )


def combine_scenarios_long(wide: DataFrame) -> DataFrame:
    """One row per scenario, sector, month, hour and non-zero class."""
    long = wide.unpivot(
        ["scenario", "base", "sector", "month", "month_txt", "hour"], list(COMBINED_CLASSES), "class", "n"
    )
    return long.filter(F.col("n") != 0).select(
        "scenario",
        "base",
        "sector",
        "month",
        "month_txt",
        "hour",
        F.col("class").startswith("NIGHT").alias("night"),
        "class",
        "n",
    )


def base_availability_summary(wide: DataFrame) -> DataFrame:
    """Flyable share per scenario, helicopter base and month over all its sectors and hours."""
    agg = wide.groupBy("scenario", "base", "month").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("n_HEMS_OK").cast("bigint").alias("n_HEMS_OK")
    )
    return agg.withColumn("HEMS_OK", F.col("n_HEMS_OK") / F.col("n"))


def icing_limit_effect(ifr3: DataFrame) -> DataFrame:
    """HEMS_OK under icing limits of 7 C, 2 C and none side by side, with the gains over 7 C."""
    names = {"IFR3": "ok_7c", "IFR3.1": "ok_2c", "IFR3.2": "ok_none"}
    agg = ifr3.filter(F.col("scenario").isin(*names)).groupBy(*CELL).agg(
        *[F.max(F.when(F.col("scenario") == s, F.col("HEMS_OK"))).alias(c) for s, c in names.items()]
    )
    return agg.select(
        *CELL,
        "ok_7c",
        "ok_2c",
        "ok_none",
        (F.col("ok_2c") - F.col("ok_7c")).alias("gain_2c"),
        (F.col("ok_none") - F.col("ok_7c")).alias("gain_none"),
    )


def lost_flight_reasons(long: DataFrame) -> DataFrame:
    """Counts and shares of the reasons a flight was lost, per scenario and cell."""
    is_loss = F.col("class").isin(*LOSS_EXTRA)
    for s in LOSS_SUFFIXES:
        is_loss = is_loss | F.col("class").endswith(s)
    losses = long.filter(is_loss & (F.col("n") != 0))
    total = F.sum("n").over(Window.partitionBy("scenario", *CELL))
    return losses.select("scenario", *CELL, "class", "n", (F.col("n") / total).alias("share"))


def outcome_shares(outcomes: DataFrame) -> DataFrame:
    """Share of each flight outcome and of flyable rows per sector, month and hour."""
    rows = with_month_hour(outcomes)
    names = {"VFR": "VFR", "IFR": "IFR", "NO FLY ICING": "NO_FLY_ICING", "NO FLY": "NO_FLY"}
    agg = rows.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("outcome") == o).alias(f"_{c}") for o, c in names.items()],
        F.count_if(F.col("can_fly")).alias("_can_fly"),
    )
    return agg.select(
        *CELL,
        "n",
        *[(F.col(f"_{c}") / F.col("n")).alias(c) for c in names.values()],
        (F.col("_can_fly") / F.col("n")).alias("can_fly"),
    )


def class_frequencies(vfr: DataFrame) -> DataFrame:
    """Rows per cascade class, per sector overall (month and hour NULL) and per month and hour, ranked."""
    rows = with_month_hour(vfr)
    per_cell = rows.groupBy(*CELL, "vfr_class").agg(F.count(F.lit(1)).alias("n"))
    overall = per_cell.groupBy("sector", "vfr_class").agg(F.sum("n").cast("bigint").alias("n")).select(
        "sector", F.lit(None).cast("int").alias("month"), F.lit(None).cast("int").alias("hour"), "vfr_class", "n"
    )
    both = per_cell.unionByName(overall)
    rank = F.row_number().over(Window.partitionBy(*CELL).orderBy(F.desc("n"), F.asc("vfr_class")))
    return both.select(*CELL, "vfr_class", "n", rank.alias("class_rank"))


def missing_value_profile(decoded: DataFrame, columns) -> DataFrame:
    """NULL count per column and the total row count, in one pass over the table."""
    agg = decoded.agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in columns]
    )
    stacked = agg.select(
        "row_count",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("nulls")) for c in columns])
        ).alias("s"),
    )
    return stacked.select("s.column_name", F.col("s.nulls").cast("bigint").alias("nulls"), "row_count")


def archive_coverage(raw_lines: DataFrame, required: DataFrame, min_files: int = 6) -> DataFrame:
    """Archive files per required station and kind, zero included; ``few`` flags fewer than ``min_files``."""
    files = raw_lines.select("kind", "icao", "file_name").distinct().groupBy("icao", "kind").agg(
        F.count(F.lit(1)).alias("files")
    )
    kinds = required.select("icao", F.explode(F.array(F.lit("METAR"), F.lit("TAF"))).alias("kind"))
    joined = kinds.join(files, ["icao", "kind"], "left")
    n = F.coalesce(F.col("files"), F.lit(0)).cast("bigint")
    return joined.select("icao", "kind", n.alias("files"), (n < min_files).alias("few"))
