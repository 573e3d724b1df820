"""Reverse geocoding: the enrichment flow against a brute-force computation
with a fake geocoder, and the HTTP reply handling with a patched opener.
Replies below are made up for the tests."""

import io
import json

from eventide.operators.lookup import HttpReverseGeocoder
from eventide.plans import traffic


class FakeGeocoder:
    """Answers from the coordinates themselves; misses south of 30 degrees."""

    def open(self):
        pass

    def get_many(self, keys):
        out = {}
        for k in keys:
            lon, lat = (float(x) for x in k.split(","))
            if lat >= 30:
                out[k] = json.dumps({"province": f"P{int(lon)}", "city": f"C{int(lat)}", "district": "D"})
        return out

    def close(self):
        pass


def test_enrichment_matches_brute_force(spark, small_dir):
    got = {r["line_id"]: (r["province"], r["city"], r["district"])
           for r in traffic.enrich_traffic_geocode(spark, small_dir, geocoder_factory=FakeGeocoder).collect()}
    lines = traffic.valid_lines(spark, small_dir, ["longitude", "latitude"]).collect()
    assert len(got) == len(lines)
    for r in lines:
        lon, lat = r["longitude"], r["latitude"]
        if lon is None or lat is None or round(lat, 6) < 30:
            want = ("", "", "")
        else:
            key = f"{lon:.6f},{lat:.6f}"
            lon6, lat6 = (float(x) for x in key.split(","))
            want = (f"P{int(lon6)}", f"C{int(lat6)}", "D")
        assert got[r["line_id"]] == want, r


class _Reply(io.BytesIO):
    def __init__(self, status, body):
        super().__init__(body.encode())
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_reply_handling(monkeypatch):
    import urllib.request
    replies = {
        "1,2": (200, json.dumps({"regeocode": {"addressComponent": {"province": "P", "city": [], "district": "D"}}})),
        "3,4": (500, "{}"),
        "5,6": (200, "not json"),
    }
    monkeypatch.setattr(urllib.request, "urlopen",
                        lambda url, timeout: _Reply(*replies[url.rsplit("=", 1)[1]]))
    g = HttpReverseGeocoder("http://geo.invalid/regeo?location={location}")
    got = g.get_many(["1,2", "3,4", "5,6"])
    assert json.loads(got["1,2"]) == {"province": "P", "city": "", "district": "D"}
    assert got["3,4"] is None and got["5,6"] is None
    assert HttpReverseGeocoder(None).get_many(["1,2"]) == {"1,2": None}
