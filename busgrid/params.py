"""Job parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Tunable thresholds of the GPS jobs.

    cell_m          edge of a grid cell in metres; stop matching joins on cells
    delay_factor    a run is delayed when slower than this times the link's fastest run
    max_gap_s       a track is cut into sessions where two pings are more than this apart
    cut_by_date     also cut tracks where the date changes, so that each date stands alone
    min_pings       tracks and sessions with fewer pings than this are dropped
    min_stop_pings  trips need this many pings in stop cells
    max_step_s      interpolated and extrapolated stop steps must be shorter than this
    min_arrivals    headway keys need this many arrivals
    late_s          a message is late when it arrives more than this after its fix
    max_kmh         two positions that a bus would need more speed to join are a GPS jump
    bunch_s         two buses at a stop within this are bunched
    resample_s      gap from which the densifier inserts points
    tz              zone of wall-clock texts, report dates and hours
    bucket_s        width of the time buckets that split one device's track
                    across tasks; results do not depend on it
    scan_block      most headings folded in one group by the trip automaton's
                    scan; results do not depend on it
    """

    cell_m: int = 100
    delay_factor: float = 1.5
    max_gap_s: int = 3600
    cut_by_date: bool = False
    min_pings: int = 4
    min_stop_pings: int = 2
    max_step_s: int = 600
    min_arrivals: int = 3
    late_s: int = 300
    max_kmh: int = 120
    bunch_s: int = 120
    resample_s: int = 5
    tz: str = "UTC"
    bucket_s: int = 3600
    scan_block: int = 1024


DEFAULT = Params()
