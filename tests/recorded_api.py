"""A transport serving made-up paged responses from a JSON file, for tests."""

import json


def recorded_transport(options):
    with open(options["recorded_file"], encoding="utf-8") as f:
        responses = json.load(f)

    def call(url, headers):
        status, body = responses.get(url, [404, None])
        return status, body
    return call
