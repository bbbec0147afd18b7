"""Lakehouse layers exposed as lazy views over a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattlake.analytics import billing, tickets
from wattlake.operators import (
    envelopes,
    events,
    gold,
    messages,
    polls,
    sensors,
    silver_capacity,
    silver_energy,
    webhooks,
)
from wattlake.settings import Settings
from wattlake.sources.inputs import read_input


class Views:
    """Common job inputs. Nothing is materialized, and each job reads only the columns it uses."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = Settings.of(spark)
        self.run_time = self.settings.run_time

    def input(self, table_name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, table_name)

    def of_known_facilities(self, df: DataFrame) -> DataFrame:
        """Drop unknown facilities from a per-facility result.

        This is equivalent to filtering the input but joins far fewer rows. It uses an inner join
        because Catalyst would push a semi join back down to the input.
        """
        return df.join(self.facilities.select("facility_id"), "facility_id").select(
            *df.columns
        )

    @cached_property
    def facilities(self) -> DataFrame:
        """The facility lookup table."""
        return self.input("facilities")

    @cached_property
    def typed_readings(self) -> DataFrame:
        """All Bronze energy rows, renamed and cast to the Silver schema."""
        return silver_energy.cast_readings(self.input("energy_readings"))

    @cached_property
    def usable_readings(self) -> DataFrame:
        """Silver energy rows before unknown facilities are filtered out."""
        return silver_energy.usable_readings(self.typed_readings)

    @cached_property
    def readings(self) -> DataFrame:
        """Silver energy rows for known facilities."""
        return silver_energy.get_valid_readings(self.typed_readings, self.facilities)

    @cached_property
    def typed_reports(self) -> DataFrame:
        """All capacity records, cast to their Silver types."""
        return silver_capacity.cast_reports(self.input("capacity_reports"))

    @cached_property
    def usable_reports(self) -> DataFrame:
        """Silver capacity rows before unknown facilities are filtered out."""
        return silver_capacity.usable_reports(self.typed_reports)

    @cached_property
    def reports(self) -> DataFrame:
        """Silver capacity rows for known facilities."""
        return silver_capacity.get_valid_reports(self.typed_reports, self.facilities)

    @cached_property
    def energy_kpis(self) -> DataFrame:
        """Daily energy KPIs per facility."""
        return gold.facility_energy_kpis(self.usable_readings, self.facilities)

    @cached_property
    def capacity_summary(self) -> DataFrame:
        """Daily capacity summary per facility."""
        return gold.capacity_summary(self.usable_reports, self.facilities)

    @cached_property
    def features(self) -> DataFrame:
        """Daily forecasting features. Capacity data is read only if one of its columns is used."""
        return gold.ml_features(
            self.energy_kpis, gold.aggregate_daily_capacity(self.usable_reports)
        )

    @cached_property
    def billing_lines(self) -> DataFrame:
        """Deduplicated billing lines."""
        return billing.deduplicate_billing_lines(self.input("billing_records"))

    @cached_property
    def sensor_readings(self) -> DataFrame:
        """Sensor power readings with corrections applied, including unknown facilities."""
        return sensors.readings(sensors.decode_messages(self.input("sensor_messages")))

    @cached_property
    def tickets(self) -> DataFrame:
        """Ticket events from all accepted webhook deliveries."""
        return webhooks.get_accepted_tickets(
            self.input("webhook_deliveries"), self.settings
        )

    @cached_property
    def ticket_versions(self) -> DataFrame:
        """Ticket events that can be ordered within a ticket's version history."""
        return tickets.ticket_versions(self.tickets)

    @cached_property
    def polled_events(self) -> DataFrame:
        """RFI events from poll responses for the projects in ``rfi_projects``."""
        responses = self.input("rfi_responses")
        projects = self.input("rfi_projects")
        return events.accepted(polls.build_poll_arrivals(responses, projects))

    @cached_property
    def queued_events(self) -> DataFrame:
        """Events from all decodable queue messages."""
        return events.accepted(
            messages.build_message_arrivals(self.input("queue_messages"))
        )

    @cached_property
    def pushed_events(self) -> DataFrame:
        """Events from all valid broker envelopes."""
        return events.accepted(
            envelopes.build_push_arrivals(self.input("envelope_pushes"))
        )
