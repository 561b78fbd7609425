"""Analytics over the per-scenario series: profiles, totals, rankings, curves.

Everything here is an aggregate or a window over the series of
:mod:`hydrogrid.operators.series`. Aggregates run partial-then-final (map-side
combine), so a hot key such as the hub bus that receives a tenth of all
generator rows is reduced inside each task before the shuffle. Windows are
partitioned by scenario and block (one network's worth of rows) or by
scenario and entity (one series), never unpartitioned over result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.case import Case
from hydrogrid.functions import strip_spaces
from hydrogrid.operators import dimensions as dims
from hydrogrid.operators import series as ser

# Relative accuracy of the approximate percentiles: 1 / ACCURACY of the group size.
PERCENTILE_ACCURACY = 10000

# Sums that feed a ranking are taken in fixed point, so that they do not depend
# on the order in which partial sums meet: equal inputs then tie exactly.
EXACT = "decimal(38,10)"
# Squares of small differences need more decimals.
EXACT_SQUARES = "decimal(38,20)"


def exact_sum(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT))


def exact_avg(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.avg(c.cast(EXACT))


def _costed(case: Case) -> DataFrame:
    return ser.bus_series(case).where(F.col("marginal_cost").isNotNull())


def bus_cost_profile(case: Case) -> DataFrame:
    """Per bus and block, the spread of marginal cost across hydrologies."""
    def build():
        mc = F.col("marginal_cost")
        return (_costed(case).groupBy("id", "time", "name")
                .agg(F.count(mc).alias("scenarios"), F.avg(mc).alias("mean_cost"),
                     F.min(mc).alias("min_cost"), F.max(mc).alias("max_cost"),
                     F.stddev_pop(mc).alias("std_cost"))
                .select("id", "time", "name", "scenarios", "mean_cost", "min_cost", "max_cost",
                        "std_cost"))
    return case.memo("bus_cost_profile", build)


def bus_cost_quantiles_approx(case: Case) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each bus's cost (exact count n)."""
    q = F.percentile_approx("marginal_cost", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (_costed(case).groupBy("id")
            .agg(F.count("marginal_cost").alias("n"), q.alias("q"))
            .select("id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def generation_quantiles_approx(case: Case) -> DataFrame:
    """Approximate median and 90th percentile of each generator's output (exact count n)."""
    q = F.percentile_approx("CenPgen", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (ser.generator_series(case).where(F.col("CenPgen").isNotNull())
            .groupBy("id").agg(F.count("CenPgen").alias("n"), q.alias("q"))
            .select("id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def system_demand(case: Case) -> DataFrame:
    """Total demand per scenario and block, summed over buses."""
    def build():
        return (ser.bus_series(case).groupBy("scenario", "time")
                .agg(exact_sum("DemBarP").cast("double").alias("demand_mw"),
                     exact_sum("DemBarE").cast("double").alias("demand_mwh"),
                     F.count(F.lit(1)).alias("buses")))
    return case.memo("system_demand", build)


def generation_by_bus(case: Case) -> DataFrame:
    """Generation injected at each bus per scenario and block (zero-filled series included)."""
    def build():
        return (ser.generator_series(case).groupBy("scenario", "bus_id", "time")
                .agg(F.sum("CenPgen").alias("generation"), F.count(F.lit(1)).alias("generators")))
    return case.memo("generation_by_bus", build)


def generator_technology(case: Case) -> DataFrame:
    """id, tech: the catalog's technology in lower case ('unknown' resolved by callers)."""
    return case.generator_info.select("id", F.lower("type").alias("tech"))


def generation_by_type(case: Case) -> DataFrame:
    """Generation per scenario, block and technology."""
    tech = F.coalesce(F.col("tech"), F.lit("unknown"))
    return (ser.generator_series(case).join(generator_technology(case), "id", "left")
            .groupBy("scenario", "time", tech.alias("tech"))
            .agg(F.sum("CenPgen").alias("generation"), F.count(F.lit(1)).alias("generators")))


def bus_energy_balance(case: Case) -> DataFrame:
    """Per bus series row: local generation, demand and net export (generation - demand)."""
    gen = generation_by_bus(case).select("scenario", F.col("bus_id").alias("id"), "time",
                                         "generation", "generators")
    generation = F.when(F.col("generators").isNull(), F.lit(0.0)).otherwise(F.col("generation"))
    return (ser.bus_series(case).select("scenario", "id", "time", "DemBarP")
            .join(gen, ["scenario", "id", "time"], "left")
            .select("scenario", "id", "time", generation.alias("generation"),
                    F.col("DemBarP").alias("demand"))
            .withColumn("net", F.col("generation") - F.col("demand")))


def generator_price_at_bus(case: Case) -> DataFrame:
    """Each generator's output valued at its bus's marginal cost in the same block."""
    cost = ser.bus_series(case).select("scenario", F.col("id").alias("bus_id"), "time",
                                       "marginal_cost")
    return (ser.generator_series(case).select("scenario", "id", "time", "bus_id", "CenPgen")
            .join(cost, ["scenario", "bus_id", "time"], "left")
            .select("scenario", "id", "time", "bus_id", "CenPgen", "marginal_cost",
                    (F.col("CenPgen") * F.col("marginal_cost")).alias("revenue")))


def line_loading(case: Case) -> DataFrame:
    """abs(flow) / capacity per line series row; null when out of service or unknown."""
    def build():
        cap = F.col("capacity")
        loading = F.when(cap != 0, F.abs(F.col("flow")) / cap)
        return (ser.line_series(case)
                .select("scenario", "id", "time", "flow", "capacity", loading.alias("loading")))
    return case.memo("line_loading", build)


def congested_lines(case: Case) -> DataFrame:
    """Per line: rows, rated rows, rows at or beyond capacity, and their share."""
    names = ser.line_series(case).select("id", "name").distinct()
    counts = (line_loading(case).groupBy("id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("loading").alias("rated"),
                   F.count(F.when(F.col("loading") >= 1, 1)).alias("congested")))
    share = F.when(F.col("rated") > 0, F.col("congested") / F.col("rated"))
    return (counts.join(names, "id", "left")
            .select("id", "name", "rows", "rated", "congested", share.alias("share")))


def line_limit_violations(case: Case) -> DataFrame:
    """Flows beyond the catalog's limit in their direction (a->b when positive)."""
    limits = case.line_info.select("id", "max_flow_a_b", "max_flow_b_a")
    flow = F.col("flow")
    limit = (F.when(flow > 0, F.col("max_flow_a_b"))
             .when(flow < 0, F.col("max_flow_b_a")))
    return (ser.line_series(case).where(flow.isNotNull())
            .select("scenario", "id", "time", "flow")
            .join(limits, "id", "inner")
            .select("scenario", "id", "time", "flow", limit.alias("flow_limit"))
            .withColumn("excess", F.abs(flow) - F.col("flow_limit"))
            .where(F.col("flow_limit").isNotNull() & (F.col("excess") > 0)))


def scenario_cost_ranking(case: Case) -> DataFrame:
    """Hydrologies ranked by demand-weighted average marginal cost, most expensive first."""
    rows = ser.bus_series(case).where(F.col("marginal_cost").isNotNull()
                                      & F.col("DemBarE").isNotNull())
    per = (rows.groupBy("scenario")
           .agg(exact_sum("DemBarE").alias("energy"),
                exact_sum(F.col("marginal_cost") * F.col("DemBarE")).alias("weighted")))
    avg = F.when(F.col("energy") != 0,
                 F.col("weighted").cast("double") / F.col("energy").cast("double"))
    # One row per hydrology: the global window spans H rows.
    w = Window.orderBy(F.col("avg_cost").desc_nulls_last())
    return (per.select("scenario", F.col("energy").cast("double"), avg.alias("avg_cost"))
            .join(dims.scenario_numbers(case).select("scenario", "hydro"), "scenario")
            .select("scenario", "hydro", "energy", "avg_cost",
                    F.rank().over(w).cast("int").alias("rank")))


def top_cost_buses(case: Case, k: int = 10) -> DataFrame:
    """Per scenario, the ``k`` buses with the highest mean cost, ties at the cut kept."""
    means = (_costed(case).groupBy("scenario", "id", "name")
             .agg(exact_avg("marginal_cost").alias("exact_mean")))
    w = Window.partitionBy("scenario").orderBy(F.col("exact_mean").desc())
    return (means.withColumn("rank", F.rank().over(w).cast("int"))
            .withColumn("mean_cost", F.col("exact_mean").cast("double"))
            .where(F.col("rank") <= k)
            .select("scenario", "id", "name", "mean_cost", "rank"))


def bus_price_spread(case: Case) -> DataFrame:
    """Per scenario and block: least and greatest cost, spread, distinct levels, buses."""
    mc = F.col("marginal_cost")
    return (_costed(case).groupBy("scenario", "time")
            .agg(F.min(mc).alias("min_cost"), F.max(mc).alias("max_cost"),
                 F.count_distinct(mc).alias("levels"), F.count(F.lit(1)).alias("buses"))
            .select("scenario", "time", "min_cost", "max_cost",
                    (F.col("max_cost") - F.col("min_cost")).alias("spread"), "levels", "buses"))


def _scenario_rows(case: Case, label: str) -> DataFrame:
    """bus_series rows of the hydrology whose cleaned label equals clean(label)."""
    return ser.bus_series(case, label)


def scenario_slice(case: Case, label: str) -> DataFrame:
    """All bus series rows of one hydrology, chosen by label (spaces ignored, case kept)."""
    return _scenario_rows(case, label).select(*ser.BUS_SERIES_COLUMNS)


def scenario_diff(case: Case, label_a: str, label_b: str) -> DataFrame:
    """Change in every bus's cost, block by block, from hydrology A to hydrology B."""
    a = _scenario_rows(case, label_a).select("id", "time", F.col("marginal_cost").alias("cost_a"))
    b = _scenario_rows(case, label_b).select("id", "time", F.col("marginal_cost").alias("cost_b"))
    return (a.join(b, ["id", "time"], "inner")
            .select("id", "time", "cost_a", "cost_b",
                    (F.col("cost_b") - F.col("cost_a")).alias("diff")))


def bus_history(case: Case, bus_id: int) -> DataFrame:
    """One bus's series across every scenario, with the hydrology label."""
    scen = dims.scenario_numbers(case).select("scenario", "hydro")
    return (ser.bus_series(case).where(F.col("id") == F.lit(bus_id).cast("long"))
            .join(scen, "scenario", "inner")
            .select("scenario", "hydro", "time", "name", "marginal_cost", "DemBarE", "DemBarP",
                    "BarRetP"))


def bus_cost_map(case: Case, label: str, block: int) -> DataFrame:
    """Located buses with their cost for one hydrology and block."""
    rows = (_scenario_rows(case, label).where(F.col("time") == F.lit(block))
            .select("id", "name", "marginal_cost"))
    loc = case.bus_locations.select(F.col("id").alias("bar_id"), F.col("BarName").alias("loc_name"),
                                    "latitud", "longitud")
    return (rows.join(loc, rows["name"] == loc["loc_name"], "inner")
            .select("bar_id", "id", "name", "latitud", "longitud", "marginal_cost"))


def generator_capacity_factor(case: Case) -> DataFrame:
    """Per generator and scenario: mean output over the catalog's maximum power."""
    pmax = case.generator_info.select("id", F.col("max_power").alias("pmax"))
    means = (ser.generator_series(case).where(F.col("CenPgen").isNotNull())
             .groupBy("scenario", "id")
             .agg(F.count(F.lit(1)).alias("blocks"), F.avg("CenPgen").alias("mean_mw")))
    factor = F.when(F.col("pmax") != 0, F.col("mean_mw") / F.col("pmax"))
    return (means.join(pmax, "id", "left")
            .select("scenario", "id", "blocks", "mean_mw", "pmax", factor.alias("factor")))


def load_duration_curve(case: Case) -> DataFrame:
    """Per scenario, block demands sorted from highest to lowest with their position."""
    w = Window.partitionBy("scenario").orderBy(F.col("demand_mw").desc(), F.col("time").asc())
    return (system_demand(case).where(F.col("demand_mw").isNotNull())
            .select("scenario", F.row_number().over(w).cast("int").alias("position"), "time",
                    "demand_mw"))


def merit_order(case: Case) -> DataFrame:
    """Per scenario and block, generators stacked by variable cost with cumulative output."""
    order = Window.partitionBy("scenario", "time").orderBy("CenCVar", "id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ser.generator_series(case)
            .where(F.col("CenCVar").isNotNull() & F.col("CenPgen").isNotNull())
            .select("scenario", "time", "id", "CenCVar", "CenPgen",
                    F.row_number().over(order).cast("int").alias("merit"),
                    F.sum("CenPgen").over(running).alias("cumulative_mw")))


def bus_cost_moving_average(case: Case, width: int = 4) -> DataFrame:
    """Trailing moving average of each bus cost series over ``width`` blocks by block number."""
    w = (Window.partitionBy("scenario", "id").orderBy("time")
         .rangeBetween(-(width - 1), Window.currentRow))
    return (ser.bus_series(case)
            .select("scenario", "id", "time", "marginal_cost",
                    F.avg("marginal_cost").over(w).alias("ma4"),
                    F.count(F.lit(1)).over(w).cast("int").alias("window_rows")))


def scenario_distances(case: Case) -> DataFrame:
    """Per scenario: Euclidean distance of its bus costs from the all-hydrology mean."""
    means = (_costed(case).groupBy("id", "time")
             .agg(exact_avg("marginal_cost").cast("double").alias("mean_cost")))
    diff = F.col("marginal_cost") - F.col("mean_cost")
    return (_costed(case).join(means, ["id", "time"], "inner")
            .groupBy("scenario")
            .agg(F.sqrt(F.sum((diff * diff).cast(EXACT_SQUARES)).cast("double")).alias("distance"),
                 F.count(F.lit(1)).alias("cells")))


def representative_scenario(case: Case) -> DataFrame:
    """The one hydrology whose bus costs lie closest to the mean over all hydrologies."""
    best = (scenario_distances(case).where(F.col("cells") > 0)
            .orderBy(F.col("distance").asc(), F.col("scenario").asc()).limit(1))
    return (best.join(dims.scenario_numbers(case).select("scenario", "hydro"), "scenario")
            .select("scenario", "hydro", "distance", "cells"))


def cost_demand_regression(case: Case) -> DataFrame:
    """Per bus, least squares of marginal cost on total system demand."""
    demand = system_demand(case).where(F.col("demand_mw").isNotNull()) \
        .select("scenario", "time", F.col("demand_mw").alias("x"))
    samples = _costed(case).select("scenario", "time", "id", F.col("marginal_cost").alias("y")) \
        .join(demand, ["scenario", "time"], "inner")
    x, y = F.col("x"), F.col("y")
    agg = samples.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    intercept = F.when(ok, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx"))
    # r2 of a simple regression equals the squared correlation.
    r2 = F.when(ok & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return agg.select("id", "n", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def bus_cost_duration_curve(case: Case) -> DataFrame:
    """Per scenario and bus, block costs sorted from highest to lowest with their position."""
    w = Window.partitionBy("scenario", "id").orderBy(F.col("marginal_cost").desc(), "time")
    return (_costed(case).where(~F.isnan("marginal_cost"))
            .select("scenario", "id", F.row_number().over(w).cast("int").alias("position"), "time",
                    "name", "marginal_cost"))


def generator_dispatch_changes(case: Case, share: float = 0.5) -> DataFrame:
    """Blocks where output moves by more than ``share`` of the catalog's maximum power since the block before."""
    before = F.lag(F.struct("time", "CenPgen")).over(Window.partitionBy("scenario", "id").orderBy("time"))
    pmax = case.generator_info.select("id", F.col("max_power").alias("pmax")).where(F.col("pmax") > 0)
    return (ser.generator_series(case).withColumn("before", before)
            .where(F.col("before.time") == F.col("time") - 1)
            .withColumn("previous_mw", F.col("before.CenPgen"))
            .withColumn("change", F.col("CenPgen") - F.col("previous_mw"))
            .join(pmax, "id", "inner").where(F.abs("change") > F.lit(share) * F.col("pmax"))
            .select("scenario", "id", "time", "name", "previous_mw", "CenPgen", "change", "pmax",
                    (F.abs("change") / F.col("pmax")).alias("change_share")))


def line_flow_profile(case: Case) -> DataFrame:
    """Per line and block, the spread of signed flow across hydrologies."""
    return (ser.line_series(case).where(F.col("flow").isNotNull()).groupBy("id", "time", "name")
            .agg(F.count(F.lit(1)).alias("scenarios"), F.avg("flow").alias("mean_flow"),
                 F.min("flow").alias("min_flow"), F.max("flow").alias("max_flow")))


def congestion_rent(case: Case) -> DataFrame:
    """Per scenario and line, what energy gains in value on its way between the line's buses.

    Lines and endpoints are those of the results. A block counts when its
    energy and both buses' costs are known.
    """
    latest = ser.latest_rows(ser.within_horizon(case, case.line_results), ["Hidro", "id", "time"],
                             ["LinFluE", "bus_a", "bus_b"]).where(F.col("LinFluE").isNotNull())
    costs = ser.latest_rows(ser.within_horizon(case, case.bus_results), ["Hidro", "id", "time"], ["CMgBar"]) \
        .where(F.col("CMgBar").isNotNull())
    ends = [costs.select("Hidro", "time", F.col("id").alias(f"bus_{e}"), F.col("CMgBar").alias(f"cost_{e}"))
            for e in "ab"]
    rents = (latest.join(ends[0], ["Hidro", "time", "bus_a"], "inner")
             .join(ends[1], ["Hidro", "time", "bus_b"], "inner").groupBy("Hidro", "id")
             .agg(F.count(F.lit(1)).alias("blocks"),
                  F.sum(F.col("LinFluE") * (F.col("cost_b") - F.col("cost_a"))).alias("rent_usd")))
    names = dims.first_by_id(dims.line_index(case), ["name"]).select("id", "name")
    return (ser.with_scenario(case, rents).join(names, "id", "inner")
            .select("scenario", "id", "name", "blocks", "rent_usd"))


def energy_settlement(case: Case) -> DataFrame:
    """Per scenario and bus, energy injected and withdrawn, valued at the bus's cost block by block.

    Injections are summed per bus and block first, so a hub with very many
    generators meets its prices as one row a block.
    """
    keys = ["Hidro", "id", "time"]
    gens = dims.connected_generators(case).select("id", "bus_id")
    made = case.raw("plpcen").select(strip_spaces("Hidro").alias("Hidro"), "id", "time", "CenInyE", "src_pos")
    injected = (ser.latest_rows(ser.within_horizon(case, made), keys, ["CenInyE"]).join(gens, "id", "inner")
                .groupBy("Hidro", F.col("bus_id").alias("id"), "time").agg(F.sum("CenInyE").alias("injected")))
    buses = ser.latest_rows(ser.within_horizon(case, case.bus_results), keys, ["CMgBar", "BarRetE"]) \
        .where(F.col("CMgBar").isNotNull())

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0.0))
    price = F.col("CMgBar")
    sums = (buses.join(injected, keys, "left").groupBy("Hidro", "id")
            .agg(total(F.col("injected")).alias("injected_mwh"),
                 total(F.col("injected") * price).alias("injection_usd"),
                 total(F.col("BarRetE")).alias("withdrawn_mwh"),
                 total(F.col("BarRetE") * price).alias("withdrawal_usd")))
    return (ser.with_scenario(case, sums).join(dims.bus_names(case), "id", "inner")
            .select("scenario", "id", "name", "injected_mwh", "injection_usd", "withdrawn_mwh",
                    "withdrawal_usd", (F.col("withdrawal_usd") - F.col("injection_usd")).alias("balance_usd")))
