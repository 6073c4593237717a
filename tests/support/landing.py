"""Simulate incremental file arrival in a landing zone."""

from sessionbook.schemas import FEEDS
from tests.support.rows import write_rows

PARTS = 3


class LandingZone:
    """An input folder that receives one new file per feed with each delivery."""

    def __init__(self, path, tables):
        self.path = path
        self.folder = str(path)
        self._tables = tables
        self._deliveries = 0
        for table in ("board_listings", "session_register", "session_history"):
            write_rows(path / f"{table}.parquet", table, tables.get(table, []))
        for feed in FEEDS:
            (path / f"{feed}.parquet").mkdir()

    def deliver(self, **rows_by_feed):
        self._deliveries += 1
        for feed in FEEDS:
            file = self.path / f"{feed}.parquet" / f"{self._deliveries}.parquet"
            hidden_temp_file = file.with_name(f".{file.name}")
            write_rows(hidden_temp_file, feed, rows_by_feed.get(feed, []))
            hidden_temp_file.rename(file)

    def deliver_part(self, part):
        """Deliver one slice of every feed; rows are not in chronological order."""
        self.deliver(**{feed: self._tables[feed][part::PARTS] for feed in FEEDS})
