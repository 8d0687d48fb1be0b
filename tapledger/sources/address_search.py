"""Client for an external search API that resolves addresses to building numbers."""

from __future__ import annotations

import json
import time
from dataclasses import dataclass
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import SparkSession

URL_SETTING = "spark.tapledger.addressSearchUrl"


@dataclass(frozen=True)
class AddressSearchClient:
    """Client for an API that returns a JSON object with a ``hits`` list. ``url`` must contain a ``{query}`` placeholder.

    At most ``connections`` tasks send requests concurrently, each pausing between requests. This
    rate-limits calls to the service regardless of cluster size.
    """

    url: str
    connections: int = 4
    pause_seconds: float = 0.1
    timeout_seconds: float = 10.0
    attempts: int = 3

    @classmethod
    def from_session(cls, spark: SparkSession) -> AddressSearchClient | None:
        """Create a client from ``spark.tapledger.addressSearchUrl``, or return None if it is not set."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else None

    def hits(self, address: str) -> list[str] | None:
        """Return matching building numbers in response order, or None if all retries fail."""
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * 4**attempt)
            try:
                with urlopen(
                    self.url.format(query=quote(address, safe="")),
                    timeout=self.timeout_seconds,
                ) as response:
                    return [str(number) for number in json.load(response)["hits"]]
            except (OSError, HTTPException, ValueError, KeyError, TypeError):
                continue
        return None
