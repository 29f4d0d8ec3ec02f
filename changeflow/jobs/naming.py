"""Export file naming."""

import logging
from datetime import date, datetime

log = logging.getLogger(__name__)

# Built-in file name templates. Callers can also pass a custom template that uses the same fields.
NAME_FORMS = {
    "timestamped": "{table}_{run_time:%Y%m%dT%H%M%SZ}",
    "weekly_report": "weekly_report_{start_date:%Y-%m-%d}_to_{run_time:%Y-%m-%d}_{environment}",
    "from_version": "{table}_from_{first_version:012d}",
}
DEFAULT_NAME_FORM = "timestamped"


def build_file_stem(
    template: str,
    *,
    table: str,
    run_time: datetime,
    start_date: date,
    first_version: int | None,
    environment: str | None
) -> str:
    """Build the file name without its extension, using the default if the template is unknown or fails to render.

    `from_version` gives exactly-once exports: rerunning a window whose status was never saved
    starts at the same version and therefore overwrites the earlier file. Any other template must
    produce a unique name per run; `weekly_report` does so only if run at most once a day.
    """
    fields = {
        "table": table,
        "run_time": run_time,
        "start_date": start_date,
        "first_version": first_version,
    }
    if environment:
        fields["environment"] = environment
    try:
        return (template if "{" in template else NAME_FORMS[template.lower()]).format(
            **fields
        )
    except (AttributeError, LookupError, TypeError, ValueError) as error:
        log.warning(
            "name form %r is not usable (%r); using the default name", template, error
        )
        return NAME_FORMS[DEFAULT_NAME_FORM].format(**fields)
