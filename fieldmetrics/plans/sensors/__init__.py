"""Reports on two-channel temperature loggers.

A *site* is one logger and its landing folder; a *probe* is one of its two channels.
A temperature is *missing* if it is null, NaN or infinite. A timestamp is *valid* if it exactly matches
``YYYY-MM-DD HH:MM:SS`` and is a real date and time. Duplicate rows and probe error codes are included
unless a report states otherwise.
"""
