"""A fake HTTP service for offline tests. Its URL, API key and responses are synthetic."""

import json
from datetime import date, timedelta
from urllib.parse import parse_qsl, urlsplit

from neolake.sources.clients import HttpClient
from neolake.sources.http import Endpoint
from tests.builders import entry

API_KEY = "made-up-key"


def fake_service(failing="nothing"):
    """Return a client with one feed entry per day and three catalog pages. URLs containing ``failing`` get HTTP 500."""
    sample_entry = entry("a")

    def fake_get(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        if failing in url:
            return 500, "out of order"
        if "page" in query:
            response = {
                "page": {"total_pages": 3},
                "near_earth_objects": [{**sample_entry, "id": query["page"]}],
            }
        else:
            start = date.fromisoformat(query["start_date"])
            end = date.fromisoformat(query["end_date"])
            days = [
                start + timedelta(days=offset)
                for offset in range((end - start).days + 1)
            ]
            response = {
                "near_earth_objects": {day.isoformat(): [sample_entry] for day in days}
            }
        return 200, json.dumps({"links": {"self": url}, **response})

    return HttpClient(
        Endpoint("https://service.invalid", API_KEY, pause=0, get=fake_get),
        connections=2,
    )
