"""Clickstream analytics on the tracker's hit log.

The log can be heavily skewed by one visitor ID, such as the ID shared by all cookieless browsers.
No job in this package shuffles all of a visitor's hits into a single task.
"""
