"""The silver table bundle passed between builders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

SILVER_TABLES = (
    "silver_staging_mobile_customers",
    "silver_locations",
    "silver_devices",
    "silver_customers",
    "silver_services",
    "silver_service_groups",
    "silver_map_customer_services",
    "silver_payment_history",
)


@dataclass
class Silver:
    staging: DataFrame
    locations: DataFrame
    devices: DataFrame
    customers: DataFrame
    services: DataFrame
    service_groups: DataFrame
    customer_map: DataFrame
    payments: DataFrame
    summary: DataFrame | None = None  # ``gold.customer_summary`` of these customers, where it is stored

    def by_name(self) -> dict[str, DataFrame]:
        return dict(
            zip(
                SILVER_TABLES,
                (
                    self.staging, self.locations, self.devices, self.customers,
                    self.services, self.service_groups, self.customer_map, self.payments,
                ),
            )
        )

    @classmethod
    def from_names(cls, tables: dict[str, DataFrame]) -> "Silver":
        return cls(*(tables[name] for name in SILVER_TABLES))
