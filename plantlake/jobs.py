"""Registry of jobs by name. Each job takes a session and the input directory, and returns a DataFrame."""

from plantlake import models, streaming
from plantlake.plans import badges, batches, cycle_time, delays, refresh, workforce

PACKAGES = (badges, batches, cycle_time, delays, workforce, refresh, streaming, models)
JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
