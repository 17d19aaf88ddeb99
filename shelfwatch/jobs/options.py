"""Configuration options for refresh jobs."""

from dataclasses import dataclass, field, replace

from shelfwatch.shops import SHOPS, Shop


def _flag_field(help_text: str) -> bool:
    return field(default=False, metadata={"help": help_text})


@dataclass(frozen=True)
class RefreshOptions:
    exact_brands: bool = _flag_field(
        "match brand names exactly, case aside, instead of by containment"
    )
    listing_key_per_shop: bool = _flag_field(
        "store a listing even if the other shop has its id"
    )
    abbreviated_counters: bool = _flag_field(
        "read a units-sold label such as 2,1k as 2100"
    )
    strict_amounts: bool = _flag_field(
        "quarantine pages with a null amount instead of storing 0"
    )

    @property
    def listing_key(self) -> list[str]:
        return (
            ["source_name", "product_id"]
            if self.listing_key_per_shop
            else ["product_id"]
        )

    @property
    def shops(self) -> list[Shop]:
        return [
            replace(
                shop,
                abbreviates_sold=shop.abbreviates_sold or self.abbreviated_counters,
                rejects_null_amounts=shop.rejects_null_amounts or self.strict_amounts,
            )
            for shop in SHOPS
        ]
