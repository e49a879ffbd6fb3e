"""A stand-in for the generation service, answering requests from made-up
data: every requested operator and fuel has one record per day, value
``day of month * 10``.  Used as the data source's transport in tests."""

from __future__ import annotations

import datetime as dt
import json

SECRET = "made-up-test-key"


def _records(params):
    get = dict(params)
    fuels = [v for k, v in params if k == "facets[fueltype][]"]
    operators = [v for k, v in params if k == "facets[respondent][]"]
    start = dt.date.fromisoformat(get["start"])
    end = dt.date.fromisoformat(get["end"])
    days = []
    d = end
    while d >= start:
        days.append(d)
        d -= dt.timedelta(days=1)
    return [{"period": day.isoformat(), "respondent": op, "respondent-name": f"Op {op}",
             "fueltype": fuel, "type-name": fuel.title(), "timezone": "Central",
             "timezone-description": "Central", "value": str(day.day * 10),
             "value-units": "megawatthours"}
            for day in days for op in operators for fuel in fuels]


def answer(url, params):
    get = dict(params)
    if get.get("api_key") != SECRET:
        return 403, json.dumps({"error": f"bad key in {url}?api_key={get.get('api_key')}"})
    records = _records(params)
    offset, length = int(get["offset"]), int(get["length"])
    body = {"response": {"total": len(records), "offset": offset,
                         "data": records[offset:offset + length]},
            "request": {"params": {k: v for k, v in params if k != "api_key"}},
            "version": "2"}
    return 200, json.dumps(body)


def _page(params, most=10 ** 9, announce=True):
    records, get = _records(params), dict(params)
    offset = int(get["offset"])
    response = {"data": records[offset:offset + min(most, int(get["length"]))]}
    return 200, json.dumps({"response": response | ({"total": len(records)} if announce else {})})


def capped(url, params):
    """Sends at most 10 records a page, whatever was asked for."""
    return _page(params, most=10)


def untold(url, params):
    """Announces no total."""
    return _page(params, most=10, announce=False)


def broken_second_page(url, params):
    if int(dict(params)["offset"]):
        return 503, json.dumps({"error": "unavailable"})
    return _page(params, most=10)


def recovering(url, params):
    """Answers every other request with an error."""
    recovering.calls = getattr(recovering, "calls", 0) + 1
    return (503, "") if recovering.calls % 2 else _page(params, most=10)


def failing(url, params):
    raise ConnectionError(f"cannot reach {url}?api_key={dict(params).get('api_key')}")
