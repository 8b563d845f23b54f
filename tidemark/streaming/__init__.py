"""Structured Streaming jobs over landing notifications.

A landing system announces each file as it lands (path, format, landing
time, header).  These jobs read that announcement log as a stream, so every
file is processed once, in landing order, with progress kept in a checkpoint
folder: a stopped job restarts where it stopped, with no file read twice and
none missed.
"""
