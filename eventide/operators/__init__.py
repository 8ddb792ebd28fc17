"""Batch operators over keyed, timed event tables."""

