"""Builders for hand-made raw advert rows; every value they produce is made up for the tests."""

from __future__ import annotations

from advertflow.schemas import LISTING_ITEMS


def advert(i, **kw):
    row = {
        "id": f"t{i:04d}",
        "createdAt": "2021-05-05T10:00:00.000Z",
        "updatedAt": "2024-07-01T10:00:00.000Z",
        "data_title": f"Byt {i}",
        "data_description": "Bez výměry",
        "data_arrangement": "2+kk",
        "data_offerType": "rent",
        "data_type": "apartment",
        "data_priceTotal": str(10000 + i),
        "data_priceCurrency": "CZK",
        "data_livingArea": "50",
        "data_url": f"https://www.portal.example/{i}",
        "googleGeometry_location_coordinates_0": 14.4,
        "googleGeometry_location_coordinates_1": 50.1,
        "data_address": "Nová 1",
        "data_city": "Praha",
        "data_district": "Praha",
    }
    row.update(kw)
    return tuple(row[f.name] for f in LISTING_ITEMS.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, LISTING_ITEMS)
