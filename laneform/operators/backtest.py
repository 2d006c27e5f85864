"""Backtests: settle tickets against historical payouts over a threshold grid.

A grid of ``n`` thresholds ``t_i = hi*i/n + lo*(1 - i/n)`` rises with ``i``,
so a ticket whose entry score passes ``t_i`` passes every lower threshold.
Each ticket therefore gets one number, ``imax``, the highest index it is live
at, and every curve column at index ``i`` is a sum over tickets with
``imax >= i``. The curve is built from per-index deltas and a reverse running
sum over at most ``n`` rows per venue; tickets are never multiplied by the
grid. The spread of per-race returns uses exact decimal sums of squares.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneform.functions.columns import PASS_DECIMALS, passes, ticket_string
from laneform.operators.cleaning import payouts_dedup
from laneform.operators.scoring import MIN_STD
from laneform.operators.split import race_positions
from laneform.operators import tickets as T

STAKE = 100

CURVE_COLUMNS = ["venue", "threshold_idx", "threshold", "n_bets", "n_races", "n_hits",
                 "return_rate", "hit_rate", "std"]


@dataclass(frozen=True)
class Grid:
    """Threshold grid ``t_i = hi*i/n + lo*(1 - i/n)`` for ``i = 0..n-1``."""

    lo: float
    hi: float
    n: int = 100

    def value(self, i: int) -> float:
        return self.hi * i / self.n + self.lo * (1 - i / self.n)

    def column(self, idx: F.Column) -> F.Column:
        """The threshold at an integer index column, in double arithmetic."""
        i = idx.cast("double")
        return F.lit(self.hi) * i / F.lit(float(self.n)) + F.lit(self.lo) * (F.lit(1.0) - i / F.lit(float(self.n)))

    def snap(self, x: float) -> float | None:
        """The first grid value strictly above ``x``, or None."""
        for i in range(self.n):
            if self.value(i) > x:
                return self.value(i)
        return None

    def imax(self, score: F.Column) -> F.Column:
        """Highest index whose threshold the score passes (-1 if none, NULL score -1).

        An estimate from the grid formula is corrected by one step either way
        with the exact pass rule ``round(z, 9) >= round(t_i, 9)``.
        """
        step = (self.hi - self.lo) / self.n
        z = F.round(score, PASS_DECIMALS)
        est = F.floor((score - F.lit(self.lo)) / F.lit(step)).cast("int")
        c = F.least(F.greatest(est, F.lit(-1)), F.lit(self.n - 1))

        def ok(i):
            return F.round(self.column(i), PASS_DECIMALS) <= z

        up = F.when((c + 1 <= self.n - 1) & ok(c + 1), c + 1)
        down = F.when((c >= 0) & ~ok(c), c - 1)
        return F.coalesce(F.when(score.isNull(), F.lit(-1)), up, down, c)


WIN_GRID = Grid(0.5, 3.5)
TOP3_GRID = Grid(0.0, 2.0)


@dataclass(frozen=True)
class Strategy:
    """A betting strategy: how tickets are built, swept and settled."""

    name: str
    kind: str                      # single, exacta, trifecta, top2
    pool: str                      # payout pool used for settlement
    grid: Grid
    score: str = "z_win"           # score swept by the grid for single tickets
    threshold_r1: float | None = None
    exclude: tuple = field(default=())
    # A custom ticket builder (scores -> venue, race_code, ticket, legs,
    # entry_score) replaces the built-in kinds when given.
    builder: Callable[[DataFrame], DataFrame] | None = None

    def first_leg_threshold(self) -> float | None:
        return WIN_GRID.snap(self.threshold_r1) if self.threshold_r1 is not None else None


STRATEGIES = {
    "win": Strategy("win", "single", "win", WIN_GRID, "z_win"),
    "win_ex1": Strategy("win_ex1", "single", "win", WIN_GRID, "z_win", exclude=(1,)),
    "win_top3": Strategy("win_top3", "single", "win", TOP3_GRID, "z_top3"),
    "exacta": Strategy("exacta", "exacta", "exacta", TOP3_GRID, threshold_r1=1.9),
    "exacta_ex1": Strategy("exacta_ex1", "exacta", "exacta", TOP3_GRID, threshold_r1=0.2, exclude=(1,)),
    "trifecta": Strategy("trifecta", "trifecta", "trifecta", TOP3_GRID, threshold_r1=1.9),
    "trifecta_ex1": Strategy("trifecta_ex1", "trifecta", "trifecta", TOP3_GRID, threshold_r1=0.2,
                             exclude=(1,)),
    "place": Strategy("place", "single", "place", WIN_GRID, "z_win"),
    "exacta_top2": Strategy("exacta_top2", "top2", "exacta", WIN_GRID),
}

# The seven strategies reported together for every venue.
ALL_VENUE_STRATEGIES = ["win", "win_ex1", "win_top3", "exacta", "exacta_ex1", "trifecta",
                        "trifecta_ex1"]


def with_threshold_r1(strategy: Strategy, threshold_r1: float | None) -> Strategy:
    """The strategy with another first-leg threshold."""
    from dataclasses import replace
    return replace(strategy, threshold_r1=threshold_r1)


def build_tickets(scores: DataFrame, strategy: Strategy) -> DataFrame | None:
    """Tickets of a strategy with their ``imax`` on its grid; None if it bets nothing."""
    lo = strategy.grid.lo
    if strategy.builder is not None:
        t = scores.transform(strategy.builder).select(*T.TICKET_COLUMNS)
    elif strategy.kind == "single":
        t = T.single_tickets(scores, strategy.score, strategy.exclude)
    elif strategy.kind == "top2":
        t = T.top2_tickets_for_sweep(scores)
    else:
        t1 = strategy.first_leg_threshold()
        if t1 is None:
            return None
        build = T.exacta_tickets if strategy.kind == "exacta" else T.trifecta_tickets
        t = build(scores, t1, lo, strategy.exclude)
    return (t.withColumn("imax", strategy.grid.imax(F.col("entry_score")))
            .where(F.col("imax") >= 0))


def settle(tickets: DataFrame, payouts: DataFrame, pool: str) -> DataFrame:
    """Add ``hits`` and ``paid`` per ticket from the pool's payout rows.

    Win: a normal row with the ticket's lane, or a special refund; a void win
    pool is a loss. Exacta and trifecta: the selection equals the ticket, or
    the pool is special or void. Place: slot 1 pays on the lane or a special
    refund, slot 2 on the lane; a ticket may hit both slots.
    """
    p = payouts_dedup(payouts).where(F.col("pool") == pool)
    sel, status, amount = F.col("p.selection"), F.col("p.status"), F.col("p.amount")
    if pool == "place":
        rows = p.select("race_code", F.col("slot").alias("_slot"), F.struct("selection", "status", "amount").alias("p"))
        hit = ((sel == F.col("ticket")) | ((F.col("_slot") == 1) & (status == "special")))
    elif pool == "win":
        rows = p.select("race_code", F.struct("selection", "status", "amount").alias("p"))
        hit = ((status == "normal") & (sel == F.col("ticket"))) | (status == "special")
    else:
        rows = p.select("race_code", F.struct("selection", "status", "amount").alias("p"))
        hit = (sel == F.col("ticket")) | status.isin("special", "void")
    joined = tickets.join(rows, "race_code", "left")
    hit = F.coalesce(hit, F.lit(False))
    paid = F.when(hit, amount).otherwise(F.lit(0)).cast("long")
    if pool != "place":
        return joined.select(*tickets.columns, hit.cast("int").alias("hits"), paid.alias("paid"))
    # Place has two payout rows per race; fold them back to one row per ticket.
    return (joined.groupBy(*tickets.columns)
            .agg(F.sum(hit.cast("int")).alias("hits"), F.sum(paid).alias("paid")))


#: Pools whose selections have no order, and the strategy whose tickets name their lanes.
UNORDERED_POOLS = {"quinella": "exacta", "wide": "exacta", "trio": "trifecta"}


def unordered_tickets(tickets: DataFrame) -> DataFrame:
    """One ticket for each set of lanes, live wherever any order of them is."""
    lanes = F.array_join(F.array_sort("legs"), "-")
    return tickets.groupBy("venue", "race_code", lanes.alias("ticket")).agg(F.max("imax").alias("imax"))


def settle_unordered(tickets: DataFrame, payouts: DataFrame, pool: str) -> DataFrame:
    """Add ``hits`` and ``paid``: the pool's row for the ticket's lanes in any order, else its refund.

    If several rows qualify, the lowest slot counts. A race has a few rows in a
    pool, so they travel as one array.
    """
    row = F.struct("slot", "amount", F.array_join(F.array_sort(F.split("selection", "-")), "-").alias("lanes"), "status")
    rows = (payouts.where(F.col("pool") == pool).groupBy("race_code").agg(F.collect_set(row).alias("rows")))

    def lowest(qualifies: Callable[[F.Column], F.Column]) -> F.Column:
        return F.array_min(F.filter("rows", qualifies))["amount"]

    paid = F.coalesce(lowest(lambda r: r["lanes"] == F.col("ticket")),
                      lowest(lambda r: r["status"].isin("special", "void")))
    return tickets.join(rows, "race_code", "left").select(
        *tickets.columns, paid.isNotNull().cast("int").alias("hits"), F.coalesce(paid, F.lit(0)).cast("long").alias("paid"))


def backtest_unordered(scores: DataFrame, payouts: DataFrame, threshold_r1: float = 1.1) -> DataFrame:
    """Curves of quinella, wide and trio bets, tagged with ``pool``."""
    parts = []
    for pool, strategy in UNORDERED_POOLS.items():
        bets = build_tickets(scores, with_threshold_r1(STRATEGIES[strategy], threshold_r1))
        part = empty_curve(scores.sparkSession) if bets is None else curve(
            settle_unordered(unordered_tickets(bets), payouts, pool), TOP3_GRID)
        parts.append(part.select(F.lit(pool).alias("pool"), "*"))
    return reduce(DataFrame.unionByName, parts)


def by_grid(grids: dict[str, Grid], make: Callable[[Grid], F.Column]) -> F.Column:
    """``make`` of the grid that each row's ``strategy`` uses, written out once for each different grid."""
    different = list(dict.fromkeys(grids.values()))
    if len(different) == 1:
        return make(different[0])
    return reduce(lambda x, g: x.when(F.col("strategy").isin([n for n, own in grids.items() if own == g]), make(g)), different, F)


def race_tickets(scores: DataFrame, payouts: DataFrame, strategies: list[Strategy]) -> DataFrame:
    """Settled tickets of several strategies, tagged with ``strategy``, from one row per race.

    A race's scores and payout rows travel as two arrays, so scores are shuffled once and no
    ticket needs a join. Tickets and payments are those of :func:`build_tickets` and :func:`settle`.
    """
    races = scores.groupBy("venue", "race_code").agg(F.collect_list(F.struct("lane", "z_win", "z_top3")).alias("entrants"))
    pools = sorted({s.pool for s in strategies})
    row = F.struct("selection", "status", "amount")
    pays = payouts_dedup(payouts).where(F.col("pool").isin(pools)).groupBy("race_code").agg(
        *[F.collect_list(F.when(F.col("pool") == p, row)).alias(f"paid_{p}") for p in pools])

    def ticket(s: Strategy, score: F.Column, *legs: F.Column) -> F.Column:
        return F.struct(F.lit(s.name).alias("strategy"), F.lit(s.pool).alias("pool"), ticket_string(*legs).alias("ticket"), score.alias("score"))

    def tickets(s: Strategy) -> F.Column:
        allowed = F.filter("entrants", lambda e: ~e["lane"].isin(list(s.exclude))) if s.exclude else F.col("entrants")
        if s.kind == "single":
            return F.transform(allowed, lambda e: ticket(s, e[s.score], e["lane"]))
        firsts = F.filter(allowed, lambda e: passes(e["z_win"], F.lit(s.first_leg_threshold())))
        others = F.filter("entrants", lambda e: passes(e["z_top3"], F.lit(s.grid.lo)))

        def rest(*lanes: F.Column) -> F.Column:
            return F.filter(others, lambda e: ~reduce(lambda x, y: x | y, [e["lane"] == lane for lane in lanes]))

        if s.kind == "exacta":
            return F.flatten(F.transform(firsts, lambda a: F.transform(rest(a["lane"]), lambda b: ticket(s, b["z_top3"], a["lane"], b["lane"]))))
        return F.flatten(F.flatten(F.transform(firsts, lambda a: F.transform(rest(a["lane"]), lambda b: F.transform(
            rest(a["lane"], b["lane"]), lambda c: ticket(s, F.least(b["z_top3"], c["z_top3"]), a["lane"], b["lane"], c["lane"]))))))

    live = [s for s in strategies if s.kind == "single" or s.first_leg_threshold() is not None]
    bets = races.join(pays, "race_code", "left").select("venue", "race_code", *[f"paid_{p}" for p in pools], F.inline(F.concat(*map(tickets, live))))
    bets = bets.withColumn("imax", by_grid({s.name: s.grid for s in live}, lambda g: g.imax(F.col("score"))))
    rows = reduce(lambda x, p: x.when(F.col("pool") == p, F.col(f"paid_{p}")), pools, F)
    bets = bets.where("imax >= 0").select("strategy", "venue", "race_code", "ticket", "imax", "pool", F.explode_outer(rows).alias("p"))
    named, status = F.col("p.selection") == F.col("ticket"), F.col("p.status")
    hit = F.coalesce(F.when(F.col("pool") == "win", ((status == "normal") & named) | (status == "special"))
                     .otherwise(named | status.isin("special", "void")), F.lit(False))
    return bets.select("strategy", "venue", "race_code", "ticket", "imax", hit.cast("int").alias("hits"),
                       F.when(hit, F.col("p.amount")).otherwise(0).cast("long").alias("paid"))


def curve(settled: DataFrame, grid: Grid | dict[str, Grid]) -> DataFrame:
    """Per (venue, threshold_idx) counts, return rate, hit rate and spread; with several grids also per strategy.

    Each ticket contributes a delta at its ``imax``. Ordered by ``imax``
    descending inside its race, the first ticket marks the race as bet on,
    and each hit ticket moves the race's paid amount from ``v_prev`` to ``v``,
    adding ``v - v_prev`` and ``v^2 - v_prev^2`` to the sums behind the spread.
    """
    by = ["strategy", "venue"] if isinstance(grid, dict) else ["venue"]
    idx = F.col("threshold_idx")
    threshold = grid.column(idx) if isinstance(grid, Grid) else by_grid(grid, lambda g: g.column(idx))
    w = Window.partitionBy(*by[:-1], "race_code").orderBy(F.col("imax").desc(), F.col("ticket"))
    w_cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_hit = F.col("hits") > 0
    hit_paid = F.when(is_hit, F.col("paid")).otherwise(F.lit(0)).cast("long")
    v = F.sum(hit_paid).over(w_cum)
    n_hit_rows = F.sum(is_hit.cast("int")).over(w_cum)
    dec = "decimal(38,0)"
    deltas = (settled
              .withColumn("_v", v)
              .withColumn("_first_hit", is_hit & (n_hit_rows == 1))
              .withColumn("_race", (F.row_number().over(w) == 1).cast("long"))
              .select(*by, F.col("imax").alias("idx"),
                      F.lit(1).cast("long").alias("bets"), F.col("hits").cast("long").alias("hits"),
                      F.col("paid").cast("long").alias("paid"), F.col("_race").alias("races"),
                      hit_paid.alias("s1"),
                      F.when(is_hit, F.col("_v").cast(dec) * F.col("_v").cast(dec)
                             - (F.col("_v") - F.col("paid")).cast(dec) * (F.col("_v") - F.col("paid")).cast(dec))
                      .otherwise(F.lit(0).cast(dec)).alias("s2"),
                      F.col("_first_hit").cast("long").alias("c")))
    sums = deltas.groupBy(*by, "idx").agg(*[F.sum(c).alias(c) for c in
                                               ("bets", "hits", "paid", "races", "s1", "s2", "c")])
    wv = Window.partitionBy(*by).orderBy(F.col("idx").desc())
    cum = wv.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = sums.select(*by, "idx", F.coalesce(F.lead("idx").over(wv), F.lit(-1)).alias("_below"),
                      *[F.sum(c).over(cum).alias(c) for c in ("bets", "hits", "paid", "races", "s1", "s2", "c")])
    # The running sums hold unchanged from one delta index down to the next.
    spread = acc.withColumn("threshold_idx", F.explode(F.sequence(F.col("_below") + 1, F.col("idx"))))
    var_num = (F.col("c").cast(dec) * F.col("s2") - F.col("s1").cast(dec) * F.col("s1").cast(dec))
    var = var_num.cast("double") / (F.col("c").cast("double") * (F.col("c") - 1).cast("double"))
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    std = (F.when(F.col("c") >= 2,
                  F.when(sd < MIN_STD, F.lit(0.0)).otherwise(sd)
                  * F.sqrt(F.col("races").cast("double")) / (F.lit(float(STAKE)) * F.col("bets"))))
    return (spread.where(F.col("bets") > 0)
            .select(*by, idx.cast("int").alias("threshold_idx"), threshold.alias("threshold"),
                    F.col("bets").alias("n_bets"), F.col("races").alias("n_races"),
                    F.col("hits").alias("n_hits"),
                    (F.col("paid") / (F.lit(float(STAKE)) * F.col("bets"))).alias("return_rate"),
                    (F.col("hits") / F.col("races")).alias("hit_rate"),
                    std.alias("std")))


def empty_curve(spark) -> DataFrame:
    return spark.createDataFrame([], "venue string, threshold_idx int, threshold double, n_bets bigint, "
                                     "n_races bigint, n_hits bigint, return_rate double, "
                                     "hit_rate double, std double")


def backtest(scores: DataFrame, payouts: DataFrame, strategy: Strategy) -> DataFrame:
    """The curve of one strategy per venue over its grid."""
    tickets = build_tickets(scores, strategy)
    if tickets is None:
        return empty_curve(scores.sparkSession)
    return curve(settle(tickets, payouts, strategy.pool), strategy.grid)


def backtest_all(scores: DataFrame, payouts: DataFrame,
                 names: list[str] | None = None) -> DataFrame:
    """Curves of several strategies in one result, tagged with ``strategy``."""
    chosen = [STRATEGIES[n] for n in (names or ALL_VENUE_STRATEGIES)]
    together = [s for s in chosen if s.kind in ("single", "exacta", "trifecta") and s.pool != "place" and s.builder is None]
    parts = [backtest(scores, payouts, s).select(F.lit(s.name).alias("strategy"), "*") for s in chosen if s not in together]
    if together:
        parts.append(curve(race_tickets(scores, payouts, together), {s.name: s.grid for s in together}))
    return reduce(DataFrame.unionByName, parts)


def by_half(scores: DataFrame) -> DataFrame:
    """``scores`` with ``venue`` as (venue, late): whether a race is in the later half of its venue's races."""
    races = race_positions(scores.select("venue", "race_code", "race_ts").dropDuplicates(["race_code"]))
    late = races.select("race_code", (F.col("seq") > F.floor(F.col("n") / 2)).alias("late"))
    return scores.join(late, "race_code").withColumn("venue", F.struct("venue", "late"))


def return_rank() -> F.Column:
    """Orders curve rows of one venue and strategy by return; ties go to more bets, then to the lower threshold."""
    return F.struct(F.round("return_rate", 9), "n_bets", -F.col("threshold_idx"))


def chosen_thresholds(curves: DataFrame, lower: int = 0) -> DataFrame:
    """Per venue and strategy the threshold that returned most in the early half, and its return in the late one.

    ``curves`` come from scores prepared with ``by_half``. Only thresholds with more
    than ``lower`` early bets are considered; ties go to more bets, then to the lower
    threshold.
    """
    best = (curves.where(~F.col("venue.late") & (F.col("n_bets") > lower))
            .groupBy(F.col("venue.venue").alias("venue"), "strategy")
            .agg(F.max_by(F.struct("threshold_idx", "threshold", F.col("n_bets").alias("early_n_bets"),
                                   F.col("return_rate").alias("early_return_rate")), return_rank()).alias("best"))
            .select("venue", "strategy", "best.*"))
    late = curves.where("venue.late").select(
        F.col("venue.venue").alias("venue"), "strategy", "threshold_idx",
        *[F.col(c).alias(f"late_{c}") for c in ("n_bets", "n_races", "hit_rate", "return_rate")])
    return best.join(late, ["venue", "strategy", "threshold_idx"], "left").select(
        *best.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("late_n_bets", "late_n_races")],
        "late_hit_rate", "late_return_rate")


def daily_bets(scores: DataFrame, payouts: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Tickets, hits and payments per strategy, venue, day and highest live threshold index."""
    days = scores.withColumn("venue", F.struct("venue", F.to_date("race_ts").alias("race_date")))
    bets = race_tickets(days, payouts, [STRATEGIES[n] for n in names or ALL_VENUE_STRATEGIES])
    return bets.groupBy("strategy", "venue.venue", "venue.race_date", "imax").agg(
        F.count("*").alias("n_bets"), F.sum("hits").alias("n_hits"), F.sum("paid").alias("paid"))


def walk_forward(daily: DataFrame) -> DataFrame:
    """Each strategy's running balance when every month bets at the thresholds that earlier months favour.

    ``daily`` comes from :func:`daily_bets`. A venue without a bet in earlier months sits the month
    out. All windows run over months, days or threshold indexes, whose number the calendar bounds.
    """
    by = ["strategy", "venue", "month"]
    daily = daily.withColumn("month", F.trunc("race_date", "month"))
    grid = daily.select(*by).distinct().withColumn("threshold_idx", F.explode(F.sequence(F.lit(0), F.lit(max(WIN_GRID.n, TOP3_GRID.n) - 1))))
    sums = daily.groupBy(*by, F.col("imax").alias("threshold_idx")).agg(F.sum("n_bets").alias("n_bets"), F.sum("paid").alias("paid"))
    earlier = Window.partitionBy(*by[:-1], "threshold_idx").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    live = Window.partitionBy(*by).orderBy(F.desc("threshold_idx")).rowsBetween(Window.unboundedPreceding, 0)
    past = grid.join(sums, [*by, "threshold_idx"], "left")
    for window in (earlier, live):
        past = past.select(*by, "threshold_idx", *[F.sum(c).over(window).alias(c) for c in ("n_bets", "paid")])
    choice = (past.where("n_bets > 0").withColumn("return_rate", F.col("paid") / (F.lit(float(STAKE)) * F.col("n_bets")))
              .groupBy(*by).agg(F.max_by("threshold_idx", return_rank()).alias("threshold_idx")))
    days = daily.join(choice, by).where(F.col("imax") >= F.col("threshold_idx")).groupBy("strategy", "race_date").agg(
        *[F.sum(c).alias(c) for c in ("n_bets", "n_hits", "paid")])
    so_far = Window.partitionBy("strategy").orderBy("race_date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("balance", F.sum(F.col("paid") - STAKE * F.col("n_bets")).over(so_far))
            .withColumn("drawdown", F.greatest(F.lit(0), F.max("balance").over(so_far)) - F.col("balance")))


def bet_slip(scores: DataFrame, payouts: DataFrame, curves: DataFrame) -> DataFrame:
    """Tickets for races still to be run, at the threshold of each venue and strategy that returned most in ``curves``.

    ``payouts`` only lends its columns: nothing is settled. Venues without a past bet get no ticket.
    """
    best = curves.groupBy("venue", "strategy").agg(F.max_by(F.struct(
        "threshold_idx", "threshold", F.col("n_bets").alias("past_n_bets"), F.col("return_rate").alias("past_return_rate")), return_rank()).alias("best"))
    bets = race_tickets(scores, payouts.where("false"), [STRATEGIES[n] for n in ALL_VENUE_STRATEGIES])
    return bets.join(best, ["venue", "strategy"]).where("imax >= best.threshold_idx").select("race_code", "strategy", "ticket", "venue", "best.*")


def ledger(scores: DataFrame, payouts: DataFrame, strategy: Strategy,
           threshold_idx: int | None = None) -> DataFrame:
    """Every live ticket per threshold index with its return (NULL on a loss).

    With ``threshold_idx`` only that index is kept, so no ticket is repeated.
    """
    tickets = build_tickets(scores, strategy)
    if tickets is None:
        return scores.sparkSession.createDataFrame(
            [], "venue string, threshold_idx int, race_code string, ticket string, paid int")
    s = settle(tickets, payouts, strategy.pool)
    if threshold_idx is None:
        s = s.withColumn("threshold_idx", F.explode(F.sequence(F.lit(0), F.col("imax"))))
    else:
        s = s.where(F.col("imax") >= threshold_idx).withColumn("threshold_idx", F.lit(threshold_idx))
    return s.select("venue", F.col("threshold_idx").cast("int").alias("threshold_idx"), "race_code",
                    "ticket", F.when(F.col("hits") > 0, F.col("paid")).cast("int").alias("paid"))


def risk_series(curves: DataFrame) -> DataFrame:
    """Return band, risk-adjusted return and counts for each curve row."""
    std = F.col("std")
    return curves.select("strategy", "venue", "threshold_idx",
                         (F.col("return_rate") - std).alias("band_lo"),
                         (F.col("return_rate") + std).alias("band_hi"),
                         F.when(std != 0, (F.col("return_rate") - 1) / std).alias("sharpe"),
                         "hit_rate", "n_races", "n_bets")


def screen_curve(curves: DataFrame, min_hit_rate: float = 0.3,
                 min_return_rate: float = 1.0) -> DataFrame:
    """Curve rows whose hit rate or return rate is strictly above a floor."""
    return curves.where((F.col("hit_rate") > min_hit_rate) | (F.col("return_rate") > min_return_rate))


def race_coverage(curves: DataFrame, scores: DataFrame) -> DataFrame:
    """Share of a venue's holdout races (with some win z >= 0) each curve row bets on."""
    all_races = (scores.where(F.col("z_win") >= 0).groupBy("venue")
                 .agg(F.count_distinct("race_code").alias("n_all_races")))
    return (curves.join(all_races, "venue", "left")
            .select("strategy", "venue", "threshold_idx",
                    F.coalesce("n_all_races", F.lit(0)).cast("long").alias("n_all_races"),
                    F.when(F.col("n_all_races") > 0, F.col("n_races") / F.col("n_all_races")).alias("coverage")))


# Reference SQL (DuckDB dialect) stating what the jobs of this module return.
# Tests run it over the same tables, registered as views under their stored
# names, and compare the results with the Spark jobs.

from laneform.operators.cleaning import RACE_URLS_SQL
from laneform.operators.scoring import ALL_HOLDOUT_SCORES_SQL, HOLDOUT_SCORES_SQL, _passes


def _scores_cte() -> str:
    return f"WITH s AS ({HOLDOUT_SCORES_SQL})"

def _grid(lo: float, hi: float) -> str:
    return (f"SELECT CAST(i AS INT) AS threshold_idx, "
            f"CAST({hi} AS DOUBLE) * i / 100.0 + CAST({lo} AS DOUBLE) * (1 - i / 100.0) AS threshold "
            f"FROM range(100) t(i)")

def _curve(tickets_at: str) -> str:
    """Curve from a relation (venue, threshold_idx, threshold, race_code, ticket, hits, paid)."""
    return f"""
, bets AS ({tickets_at}),
per_race AS (SELECT venue, threshold_idx, race_code, sum(hits) AS rh, sum(paid) AS rp
             FROM bets GROUP BY ALL)
SELECT b.venue, b.threshold_idx, any_value(b.threshold) AS threshold,
       count(*) AS n_bets, count(DISTINCT b.race_code) AS n_races, sum(b.hits) AS n_hits,
       sum(b.paid) / (100.0 * count(*)) AS return_rate,
       sum(b.hits) / count(DISTINCT b.race_code) AS hit_rate,
       CASE WHEN any_value(sd.sd) < 1e-12 THEN 0.0 ELSE any_value(sd.sd) END
         * sqrt(count(DISTINCT b.race_code)) / (100.0 * count(*)) AS std
FROM bets b LEFT JOIN (SELECT venue, threshold_idx, stddev_samp(rp) AS sd FROM per_race
                       WHERE rh > 0 GROUP BY ALL) sd USING (venue, threshold_idx)
GROUP BY b.venue, b.threshold_idx
"""

def _first_grid_value_above(x: float) -> float | None:
    for i in range(100):
        t = 3.5 * i / 100 + 0.5 * (1 - i / 100)
        if t > x:
            return t
    return None

def _hit(pool: str, ticket: str) -> str:
    if pool == "win":
        return f"((w.status = 'normal' AND w.selection = {ticket}) OR w.status = 'special')"
    return f"(w.selection = {ticket} OR w.status IN ('special', 'void'))"

def _bets_sql(strategy: str) -> str:
    """Settled tickets of one strategy at every threshold, from the scores ``s``."""
    win_grid, top3_grid = _grid(0.5, 3.5), _grid(0.0, 2.0)
    pays = "(SELECT DISTINCT * FROM payouts)"
    if strategy in ("win", "win_ex1", "win_top3", "place"):
        z = "z_top3" if strategy == "win_top3" else "z_win"
        grid = top3_grid if strategy == "win_top3" else win_grid
        excl = "AND s.lane <> 1" if strategy == "win_ex1" else ""
        if strategy == "place":
            settle = f"""
  SELECT s.venue, g.threshold_idx, g.threshold, s.race_code, CAST(s.lane AS VARCHAR) AS ticket,
    coalesce((SELECT count(*) FROM {pays} p WHERE p.race_code = s.race_code AND p.pool = 'place'
              AND (p.selection = CAST(s.lane AS VARCHAR) OR (p.slot = 1 AND p.status = 'special'))), 0) AS hits,
    coalesce((SELECT sum(amount) FROM {pays} p WHERE p.race_code = s.race_code AND p.pool = 'place'
              AND (p.selection = CAST(s.lane AS VARCHAR) OR (p.slot = 1 AND p.status = 'special'))), 0) AS paid
  FROM s JOIN ({grid}) g ON {_passes('s.' + z, 'g.threshold')}"""
        else:
            hit = _hit("win", "CAST(s.lane AS VARCHAR)")
            settle = f"""
  SELECT s.venue, g.threshold_idx, g.threshold, s.race_code, CAST(s.lane AS VARCHAR) AS ticket,
         CAST(coalesce({hit}, false) AS INT) AS hits,
         CASE WHEN coalesce({hit}, false) THEN w.amount ELSE 0 END AS paid
  FROM s JOIN ({grid}) g ON {_passes('s.' + z, 'g.threshold')} {excl}
  LEFT JOIN (SELECT * FROM {pays} WHERE pool = 'win') w ON w.race_code = s.race_code"""
        return settle
    if strategy == "exacta_top2":
        hit = _hit("exacta", "t.ticket")
        settle = f"""
  SELECT t.venue, g.threshold_idx, g.threshold, t.race_code, t.ticket,
         CAST(coalesce({hit}, false) AS INT) AS hits,
         CASE WHEN coalesce({hit}, false) THEN w.amount ELSE 0 END AS paid
  FROM (SELECT venue, race_code,
               CAST(list(lane ORDER BY z_win DESC, lane)[1] AS VARCHAR) || '-' ||
               CAST(list(lane ORDER BY z_win DESC, lane)[2] AS VARCHAR) AS ticket,
               list(z_win ORDER BY z_win DESC, lane)[2] AS entry
        FROM s WHERE z_win IS NOT NULL GROUP BY venue, race_code HAVING count(*) >= 2) t
  JOIN ({win_grid}) g ON {_passes('t.entry', 'g.threshold')}
  LEFT JOIN (SELECT * FROM {pays} WHERE pool = 'exacta') w ON w.race_code = t.race_code"""
        return settle
    r1 = 1.9 if strategy in ("exacta", "trifecta") else 0.2
    t1 = _first_grid_value_above(r1)
    excl = "AND a.lane <> 1" if strategy.endswith("_ex1") else ""
    pool = "exacta" if strategy.startswith("exacta") else "trifecta"
    if pool == "exacta":
        legs = "CAST(a.lane AS VARCHAR) || '-' || CAST(b.lane AS VARCHAR)"
        join_c = ""
        entry = "b.z_top3"
    else:
        legs = "CAST(a.lane AS VARCHAR) || '-' || CAST(b.lane AS VARCHAR) || '-' || CAST(c.lane AS VARCHAR)"
        join_c = "JOIN s c ON c.race_code = a.race_code AND c.lane <> a.lane AND c.lane <> b.lane"
        entry = "least(b.z_top3, c.z_top3)"
    hit = _hit(pool, "t.ticket")
    settle = f"""
  SELECT t.venue, g.threshold_idx, g.threshold, t.race_code, t.ticket,
         CAST(coalesce({hit}, false) AS INT) AS hits,
         CASE WHEN coalesce({hit}, false) THEN w.amount ELSE 0 END AS paid
  FROM (SELECT a.venue, a.race_code, {legs} AS ticket, {entry} AS entry
        FROM s a JOIN s b ON b.race_code = a.race_code AND b.lane <> a.lane {join_c}
        WHERE {_passes('a.z_win', str(t1))} {excl}) t
  JOIN ({top3_grid}) g ON {_passes('t.entry', 'g.threshold')}
  LEFT JOIN (SELECT * FROM {pays} WHERE pool = '{pool}') w ON w.race_code = t.race_code"""
    return settle

def backtest_sql(strategy: str) -> str:
    """Reference SQL of one strategy's curve."""
    return _scores_cte() + _curve(_bets_sql(strategy))

BACKTEST_ALL_VENUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS strategy, * FROM ({backtest_sql(n)})" for n in ALL_VENUE_STRATEGIES)

BACKTEST_WITH_NON_FINISHERS_SQL = BACKTEST_ALL_VENUES_SQL.replace(HOLDOUT_SCORES_SQL, ALL_HOLDOUT_SCORES_SQL)

def _unordered_sql(pool: str) -> str:
    more = "JOIN s c ON c.race_code = a.race_code AND c.lane <> a.lane AND c.lane <> b.lane" if pool == "trio" else ""
    lanes, entry = ("[a.lane, b.lane, c.lane]", "least(b.z_top3, c.z_top3)") if more else ("[a.lane, b.lane]", "b.z_top3")
    pay = f"""SELECT arg_min(amount, slot) FROM payouts p WHERE p.race_code = t.race_code AND p.pool = '{pool}'"""
    return _scores_cte() + _curve(f"""
  SELECT venue, threshold_idx, threshold, race_code, ticket, CAST(pay IS NOT NULL AS INT) AS hits, coalesce(pay, 0) AS paid
  FROM (SELECT t.*, coalesce(
          ({pay} AND array_to_string(list_sort(string_split(p.selection, '-')), '-') = t.ticket),
          ({pay} AND p.status IN ('special', 'void'))) AS pay
        FROM (SELECT DISTINCT a.venue, g.threshold_idx, g.threshold, a.race_code,
                     array_to_string(list_sort({lanes}), '-') AS ticket
              FROM s a JOIN s b ON b.race_code = a.race_code AND b.lane <> a.lane {more}
              JOIN ({_grid(0.0, 2.0)}) g ON {_passes(entry, 'g.threshold')}
              WHERE {_passes('a.z_win', str(_first_grid_value_above(1.1)))}) t)""")

UNORDERED_POOLS_SQL = "\nUNION ALL\n".join(f"SELECT '{p}' AS pool, * FROM ({_unordered_sql(p)})" for p in UNORDERED_POOLS)

def _half_sql(which: str) -> str:
    """The curves of all strategies over the races of one half."""
    return BACKTEST_ALL_VENUES_SQL.replace(HOLDOUT_SCORES_SQL, f"""
SELECT * FROM ({HOLDOUT_SCORES_SQL}) WHERE race_code IN (
  SELECT race_code FROM (
    SELECT race_code, row_number() OVER (PARTITION BY venue ORDER BY race_ts, race_code) AS seq,
           count(*) OVER (PARTITION BY venue) AS n
    FROM (SELECT DISTINCT venue, race_code, race_ts FROM ({HOLDOUT_SCORES_SQL})))
  WHERE {which})""")

CHOSEN_THRESHOLDS_SQL = f"""
WITH early AS ({_half_sql('seq <= n // 2')}), late AS ({_half_sql('seq > n // 2')}),
best AS (SELECT * FROM early WHERE n_bets > 0 QUALIFY row_number() OVER (
  PARTITION BY venue, strategy ORDER BY round(return_rate, 9) DESC, n_bets DESC, threshold_idx) = 1)
SELECT b.venue, b.strategy, b.threshold_idx, b.threshold, b.n_bets AS early_n_bets, b.return_rate AS early_return_rate,
       coalesce(l.n_bets, 0) AS late_n_bets, coalesce(l.n_races, 0) AS late_n_races,
       l.hit_rate AS late_hit_rate, l.return_rate AS late_return_rate
FROM best b LEFT JOIN late l USING (venue, strategy, threshold_idx)
"""

WALK_FORWARD_SQL = _scores_cte() + ", bets AS (" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS strategy, venue, threshold_idx, race_code, hits, paid FROM ({_bets_sql(n)})" for n in ALL_VENUE_STRATEGIES) + """),
dated AS (SELECT b.*, CAST(r.race_ts AS DATE) AS race_date, date_trunc('month', r.race_ts) AS month
          FROM bets b JOIN (SELECT DISTINCT race_code, race_ts FROM s) r USING (race_code)),
monthly AS (SELECT strategy, venue, month, threshold_idx, count(*) AS n, sum(paid) AS paid FROM dated GROUP BY ALL),
choice AS (SELECT m.strategy, m.venue, m.month, p.threshold_idx
           FROM (SELECT DISTINCT strategy, venue, month FROM monthly) m
           JOIN monthly p ON p.strategy = m.strategy AND p.venue = m.venue AND p.month < m.month
           GROUP BY m.strategy, m.venue, m.month, p.threshold_idx QUALIFY row_number() OVER (PARTITION BY m.strategy, m.venue, m.month
             ORDER BY round(sum(p.paid) / (100.0 * sum(p.n)), 9) DESC, sum(p.n) DESC, p.threshold_idx) = 1),
days AS (SELECT strategy, race_date, count(*) AS n_bets, sum(hits) AS n_hits, sum(paid) AS paid
         FROM dated JOIN choice USING (strategy, venue, month, threshold_idx) GROUP BY ALL),
purse AS (SELECT *, sum(paid - 100 * n_bets) OVER (PARTITION BY strategy ORDER BY race_date) AS balance FROM days)
SELECT *, greatest(0, max(balance) OVER (PARTITION BY strategy ORDER BY race_date)) - balance AS drawdown FROM purse
"""

RISK_SERIES_SQL = f"""
SELECT strategy, venue, threshold_idx, return_rate - std AS band_lo, return_rate + std AS band_hi,
       CASE WHEN std <> 0 THEN (return_rate - 1) / std END AS sharpe, hit_rate, n_races, n_bets
FROM ({BACKTEST_ALL_VENUES_SQL})
"""

SCREEN_CURVE_SQL = f"""
SELECT * FROM ({BACKTEST_ALL_VENUES_SQL}) WHERE hit_rate > 0.3 OR return_rate > 1.0
"""

RACE_COVERAGE_SQL = f"""
WITH s AS ({HOLDOUT_SCORES_SQL}),
a AS (SELECT venue, count(DISTINCT race_code) AS n_all_races FROM s WHERE z_win >= 0 GROUP BY venue)
SELECT c.strategy, c.venue, c.threshold_idx, coalesce(a.n_all_races, 0) AS n_all_races,
       CASE WHEN a.n_all_races > 0 THEN c.n_races / a.n_all_races END AS coverage
FROM ({BACKTEST_ALL_VENUES_SQL}) c LEFT JOIN a USING (venue)
"""

TICKET_LEDGER_SQL_TEMPLATE = """
WITH s AS ({scores}), u AS ({urls}),
g1 AS ({win_grid}), g3 AS ({top3_grid}), pays AS (SELECT DISTINCT * FROM payouts)
SELECT 'win' AS strategy, g1.threshold_idx, s.race_code, CAST(s.lane AS VARCHAR) AS ticket,
       CASE WHEN (w.status = 'normal' AND w.selection = CAST(s.lane AS VARCHAR)) OR w.status = 'special'
            THEN w.amount END AS paid, u.url
FROM s JOIN g1 ON round(s.z_win, 9) >= round(g1.threshold, 9)
LEFT JOIN (SELECT * FROM pays WHERE pool = 'win') w USING (race_code) LEFT JOIN u USING (race_code)
UNION ALL
SELECT 'exacta', g3.threshold_idx, a.race_code, CAST(a.lane AS VARCHAR) || '-' || CAST(b.lane AS VARCHAR),
       CASE WHEN w.selection = CAST(a.lane AS VARCHAR) || '-' || CAST(b.lane AS VARCHAR)
                 OR w.status IN ('special', 'void') THEN w.amount END, u.url
FROM s a JOIN s b ON a.race_code = b.race_code AND a.lane <> b.lane
JOIN g3 ON round(b.z_top3, 9) >= round(g3.threshold, 9)
LEFT JOIN (SELECT * FROM pays WHERE pool = 'exacta') w ON w.race_code = a.race_code
LEFT JOIN u ON u.race_code = a.race_code
WHERE round(a.z_win, 9) >= round({t1}, 9)
UNION ALL
SELECT 'trifecta', g3.threshold_idx, a.race_code,
       CAST(a.lane AS VARCHAR) || '-' || CAST(b.lane AS VARCHAR) || '-' || CAST(c.lane AS VARCHAR),
       CASE WHEN w.selection = CAST(a.lane AS VARCHAR) || '-' || CAST(b.lane AS VARCHAR) || '-' || CAST(c.lane AS VARCHAR)
                 OR w.status IN ('special', 'void') THEN w.amount END, u.url
FROM s a JOIN s b ON a.race_code = b.race_code AND a.lane <> b.lane
JOIN s c ON a.race_code = c.race_code AND c.lane <> a.lane AND c.lane <> b.lane
JOIN g3 ON round(least(b.z_top3, c.z_top3), 9) >= round(g3.threshold, 9)
LEFT JOIN (SELECT * FROM pays WHERE pool = 'trifecta') w ON w.race_code = a.race_code
LEFT JOIN u ON u.race_code = a.race_code
WHERE round(a.z_win, 9) >= round({t1}, 9)
"""

TICKET_LEDGER_SQL = TICKET_LEDGER_SQL_TEMPLATE.format(
    scores=HOLDOUT_SCORES_SQL, urls=RACE_URLS_SQL, win_grid=_grid(0.5, 3.5),
    top3_grid=_grid(0.0, 2.0), t1=_first_grid_value_above(1.9))
