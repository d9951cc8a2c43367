"""Sources and sinks: topics, saved API snapshots and the station, cause and operator registers."""
