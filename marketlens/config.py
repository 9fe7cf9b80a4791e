"""Job settings: the ticker universe and period of a load, the range and
drill targets of a report.

Settings can come from code or from a properties file with a ``[quotes]``
section (``ql``, ``period``, ``stock_daily``) and a ``[report]`` section
(``start_date``, ``end_date``, and optionally ``sectors``,
``drill_sector``, ``drill_quote``).
"""

from __future__ import annotations

import configparser
from dataclasses import dataclass, field, replace

from marketlens.functions.dates import parse_range
from marketlens.functions.tickers import parse_ticker_list

VALID_PERIODS = ("max", "1d")


@dataclass(frozen=True)
class ReportSettings:
    """Inclusive report range, the sectors to drill and one ticker to detail.

    ``sectors=None`` stands for every sector of the reported bars; in a properties
    file that is ``sectors = *``.
    """

    start: str = "2021-03-03"
    end: str = "2021-03-05"
    sectors: tuple[str, ...] | None = ("Technology", "Healthcare")
    drill_sector: str = "Technology"
    drill_quote: str = "FYYB"

    def __post_init__(self):
        parse_range(self.start, self.end)


@dataclass(frozen=True)
class LoadSettings:
    """Ticker universe, period (``max`` for full history, ``1d`` for the
    latest session) and the snapshot folder prefix of a load."""

    tickers: tuple[str, ...] = field(default_factory=tuple)
    period: str = "1d"
    snapshot_prefix: str | None = None

    def __post_init__(self):
        check_period(self.period)


@dataclass(frozen=True)
class AdhocSettings:
    """Sector universe and range of a report straight from fetched data."""

    start: str = "2020-01-01"
    end: str = "2020-02-01"
    sectors: tuple[str, ...] = ("Technology", "Healthcare")

    def __post_init__(self):
        parse_range(self.start, self.end)


def check_period(period: str) -> str:
    """Return ``period`` if it is exactly ``max`` or ``1d``; raise otherwise."""
    if period not in VALID_PERIODS:
        raise ValueError(f"period must be one of {VALID_PERIODS}, got {period!r}")
    return period


def read_properties(path: str) -> tuple[LoadSettings, ReportSettings]:
    """Read load and report settings from a properties file."""
    cp = configparser.RawConfigParser()
    if not cp.read(path):
        raise FileNotFoundError(path)
    load = LoadSettings()
    if cp.has_section("quotes"):
        q = dict(cp.items("quotes"))
        load = LoadSettings(
            tickers=tuple(parse_ticker_list(q.get("ql", ""))),
            period=q.get("period", "1d").strip(),
            snapshot_prefix=q.get("stock_daily"),
        )
    report = ReportSettings()
    if cp.has_section("report"):
        r = dict(cp.items("report"))
        sectors = r.get("sectors")
        if sectors == "*":
            named = None
        else:
            named = tuple(s.strip() for s in sectors.split(",")) if sectors else report.sectors
        report = replace(
            report,
            start=r.get("start_date", report.start),
            end=r.get("end_date", report.end),
            sectors=named,
            drill_sector=r.get("drill_sector", report.drill_sector),
            drill_quote=r.get("drill_quote", report.drill_quote),
        )
    return load, report
