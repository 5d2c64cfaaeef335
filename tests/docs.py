"""Small order documents built in tests.  All names, e-mails and values are made up."""

from __future__ import annotations

import datetime as dt

from ordermart.schema import ORDER_DOCS_SCHEMA

BATCH = dt.date(2026, 1, 2)


def _line(**kw):
    fields = ["id", "title", "description", "category", "price", "rating", "stock", "tags", "brand",
              "sku", "weight", "dimensions", "reviews", "quantity", "total", "discountedTotal"]
    return {f: kw.get(f) for f in fields}


def _customer(**kw):
    fields = ["id", "firstName", "lastName", "gender", "email", "birthDate", "address", "company",
              "password", "ssn", "bank"]
    return {f: kw.get(f) for f in fields}


def doc(order_id, customer, products, minute, batch=BATCH, **kw):
    """One order document received ``minute`` minutes after midnight before its batch."""
    received = dt.datetime.combine(batch - dt.timedelta(days=1), dt.time()) + dt.timedelta(minutes=minute)
    return {"id": order_id, "products": products, "total": kw.get("total"),
            "discountedTotal": kw.get("discountedTotal"), "totalProducts": kw.get("totalProducts"),
            "totalQuantity": kw.get("totalQuantity"), "customer": customer,
            "batch_date": batch, "received_at": received}


def _address(**kw):
    return {"address": kw.get("address"), "city": kw.get("city"), "state": kw.get("state"),
            "stateCode": kw.get("stateCode"), "postalCode": kw.get("postalCode"),
            "coordinates": kw.get("coordinates"), "country": kw.get("country")}


def golden_docs():
    """Three orders in file order 20, 10, 30 covering repeats, conflicts and empty orders."""
    ada1 = _customer(id=7, firstName="Ada", lastName="O'Neil", gender="female", email="first@example.com",
                     birthDate="1996-5-30", company={"title": "R\\D Lead", "department": None},
                     address=_address(address="1 Elm St", city="Boston", state="MA", postalCode="02134",
                                      country="US", coordinates={"lat": 42.3600825, "lng": -71.05888}),
                     password="made-up-secret", ssn="000-00-0000")
    ada2 = _customer(id=7, firstName="Ada", lastName="O'Neil", gender="female", email="second@example.com",
                     birthDate="1996-5-30")
    bo = _customer(id=0, firstName="Bo", lastName="NA", gender="MALE", email="bo@example.com",
                   birthDate="1980-12-01")

    def review(hour):
        return {"rating": 5.0, "comment": "Good", "date": f"2024-05-23T0{hour}:00:00.000Z",
                "reviewerName": "Kim", "reviewerEmail": "kim@example.com"}

    mascara = _line(id=5, title="Mascara", description="Black", category="beauty", price=9.99, rating=4.5,
                    stock=8, sku="M5", weight=2.0, tags=["mascara", "\tbeauty "],
                    dimensions={"width": 1.5, "height": 2.5, "depth": 3.5},
                    quantity=2, total=19.98, discountedTotal=18.545, reviews=[review(8), review(9)])
    cable_a = _line(id=3, title="Cable", category="audio", price=4.0, tags=[], reviews=[],
                    quantity=1, total=4.0, discountedTotal=4.0)
    cable_b = _line(id=3, title="Cable", category="audio", price=4.0, quantity=1, total=4.0, discountedTotal=4.0)
    cable_c = _line(id=3, title="Cable", category="audio", price=5.0, tags=["beauty"], reviews=[],
                    quantity=3, total=15.0, discountedTotal=13.5)
    return [doc(20, ada1, [mascara, cable_a, cable_b], 1),
            doc(10, ada2, [cable_c], 2),
            doc(30, bo, [], 3)]


def to_df(spark, docs):
    return spark.createDataFrame(docs, ORDER_DOCS_SCHEMA)
