"""Build an end-to-end job, from reader to sinks, from a JSON configuration.

Each stage names a library operator under ``"type"`` and lists its keyword arguments, so the
configuration supports everything the operators do::

    {
      "state": "/jobs/app",
      "reader": {"type": "files", "root": "/landing/app", "glob": "*.log"},
      "stages": [
        {"type": "filter_lines", "text": "lvl=debug", "keep": false},
        {"type": "parse_logfmt", "schema": "lvl string, msg string"},
        {"type": "rename", "path": "msg", "new": "message"}
      ],
      "router": {"key": "lvl", "routes": {"error": "alerts"}, "default": "archive"},
      "sinks": {
        "alerts": {"type": "http", "url": "https://alerts.example/logs"},
        "archive": {"type": "table", "path": "/tables/app"}
      }
    }

The ``state`` directory stores the reader checkpoint and the ``quarantine``, ``dead_letters`` and ``audit`` tables.
"""

__all__ = []
