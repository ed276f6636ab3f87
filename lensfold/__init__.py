"""lensfold: versioned, labelled image datasets as Spark jobs.

The library cuts raw inspection images into cumulative train/test versions,
promotes versions from a landing store to a serving store, keeps a version
log and its change feed, annotates served images, and checks the monitoring
samples of the systems involved.  Every job is a DataFrame-to-DataFrame
function; sinks that must name their files run on executors.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
