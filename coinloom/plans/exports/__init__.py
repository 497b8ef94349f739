"""Filtered, sorted and repartitioned exports of the observations for downstream consumers."""
