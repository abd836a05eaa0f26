"""A source that fetches one JSON payload per sensor-day from a URL."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Formatter
from typing import Any
from urllib.parse import quote
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class UrlSource:
    """Substitutes `{sn}` and `{date}` into a URL template and returns the response body.

    A `file://` template reads payloads from a directory mounted on every executor. Requests cover
    one day rather than a range, which bounds the response size and makes them safe to retry.
    """

    template: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __post_init__(self) -> None:
        fields = {
            name
            for _, name, _, _ in Formatter().parse(self.template)
            if name is not None
        }
        if fields != {"sn", "date"}:
            raise ValueError(
                "a URL template must have the fields {sn} and {date} and no others"
            )

    def __call__(self, request: Mapping[str, Any], attempt: int) -> str:
        url_request = Request(
            self.template.format(sn=quote(request["sn"], ""), date=request["pull_date"])
        )
        for name, value in self.headers.items():
            # Credentials must not follow a redirect to another host.
            url_request.add_unredirected_header(name, value)
        with urlopen(url_request, timeout=self.timeout_seconds) as response:
            return response.read().decode()
