"""Mappings from event columns to each provider's source field names. Aliases are listed in priority order."""

# Shell XML element names. Matching is case-insensitive and uses only letters and digits.
SHELL_XML = {
    "external_id": ("RID", "TRANSACTION_ID", "SHELL_REFERENCE"),
    "event_dt": ("TRANSACTION_DATE", "SALE_DATE", "PROCESS_DATE", "DATE"),
    "plate": ("PLATE_CD", "PLATE_CODE", "PLATE_NO", "UTTS_PLATE_NO"),
    "fuel_type_raw": ("FUEL_NAME", "PRODUCT_NAME", "FUEL_TYPE", "PRODUCT"),
    "liters": ("VOLUME", "QUANTITY", "LITER", "LITRE", "AMOUNT_LT"),
    "unit_price_try": ("UNIT_PRICE", "PRICE"),
    "amount_try": ("SALES_TOTAL_AMOUNT", "TOTAL_AMOUNT", "SALE_AMOUNT"),
    "station_code": ("RETAIL_OUTLET_CODE", "STATION_CODE", "DEALER_CODE"),
    "station_name": ("RETAIL_OUTLET_NAME", "STATION_NAME", "DEALER_NAME"),
    "station_city": (
        "RTL_OTLT_PROVINCE",
        "RETAIL_OUTLET_PROVIENCE",
        "STATION_CITY",
        "CITY_NAME",
    ),
    "receipt_no": ("INVOICE_NO",),
    "card_no": ("CARD_NO", "CARD_NUMBER"),
    "group_name": ("DEPARTMENT_NAME", "DEPT_NAME", "DEPARTMAN_ADI"),
    "odometer": ("VEHICLE_KM", "ODOMETER", "KILOMETER", "KILOMETRE"),
    "sale_type": ("SALES_TYPE", "SALE_TYPE", "TRANSACTION_TYPE"),
    "department_code": ("DEPARTMENT_CODE", "DEPT_CODE", "DEPARTMAN_KODU"),
}

# Headers of Shell's Russian export workbook.
SHELL_RUSSIAN = {
    "external_id": "External ID",
    "event_dt": "Date",
    "plate": "Номерной знак",
    "fuel_type_raw": "Вид топлива",
    "liters": "Общий литр (л)",
    "unit_price_try": "Цена (тл)",
    "amount_try": "Стоимость (тл)",
    "station_code": "Код станции",
    "station_name": "Название станции",
    "station_city": "Провинция",
    "receipt_no": "Номер счета",
    "card_no": "Номер карты",
    "group_name": "Название группы",
    "odometer": "Километраж",
    "sale_type": "Satış Tipi",
    "department_code": "Departman Kodu",
}
# Fallback plate column in the Russian workbook, and its placeholder values for a missing plate.
SHELL_FALLBACK_PLATE_HEADER = "#Н/Д"
SHELL_MISSING_PLATE_VALUES = ("Нет данных", "0", "#Н/Д")

# Headers of Shell's Turkish export workbook, and the columns required to detect that layout.
SHELL_TURKISH = {
    "event_dt": "İşlem Tarihi",
    "plate": "Plaka",
    "fuel_type_raw": "Ürün",
    "liters": "Miktar (LT)",
    "unit_price_try": "Birim Fiyat",
    "amount_try": "Tutar (TL)",
    "station_code": "İstasyon Kodu",
    "station_name": "İstasyon Adı",
    "station_city": "İstasyon İli",
    "card_no": "Kart Numarası",
    "group_name": "Departman Adı",
    "odometer": "Kilometre Bilgisi",
}
SHELL_TURKISH_REQUIRED = ("event_dt", "station_name", "plate", "liters", "amount_try")

# Normalized keywords for matching the free-form headers of Shell uploads.
SHELL_UPLOAD_ROLES = {
    "event_dt": (
        "tarih",
        "transaction date",
        "date",
        "purchase date",
        "islem tarihi",
        "дата",
    ),
    "plate": (
        "plate",
        "plaka",
        "license plate",
        "vehicle plate",
        "arac plakasi",
        "vehicle",
        "номерной знак",
        "госномер",
        "номер машины",
    ),
    "liters": (
        "liters",
        "litres",
        "volume",
        "quantity",
        "miktar",
        "volume l",
        "qty",
        "общий литр",
        "литр",
        "литры",
    ),
    "amount_try": (
        "amount",
        "total amount",
        "tutar",
        "sales amount",
        "net amount",
        "total",
        "стоимость",
        "сумма",
    ),
    "fuel_type_raw": (
        "product",
        "fuel",
        "fuel type",
        "urun",
        "product name",
        "вид топлива",
        "топливо",
    ),
    "station_name": (
        "station",
        "istasyon",
        "merchant",
        "site",
        "station name",
        "название станции",
        "станция",
    ),
    "card_no": (
        "card no",
        "card number",
        "card",
        "kart no",
        "kart",
        "номер карты",
        "карта",
    ),
    "station_code": ("station code", "код станции", "site code"),
    "receipt_no": (
        "document no",
        "receipt no",
        "invoice no",
        "transaction id",
        "fis no",
        "belge no",
        "ref no",
    ),
    "odometer": ("километраж", "mileage", "odometer"),
    "unit_price_try": ("цена", "price", "birim fiyat"),
}

# Petrol's flat layout, used in exports and responses. The invoice total is the fallback for a missing amount column.
PETROL_FLAT = {
    "external_id": "RRPID",
    "event_dt": "Alim_Tarihi",
    "plate": "PlakaNo",
    "fuel_type_raw": "PRODUCT_NAME",
    "liters": "Litre",
    "unit_price_try": "Litre_Birim_Fiyatı",
    "amount_try": "KDVli_Toplam_Tutari",
    "discount_try": "İndirim_Tutarı",
    "station_name": "STATION_NAME",
    "station_city": "STATION_CITY",
    "receipt_no": "FisNo",
    "card_no": "VIU_NO",
    "card_type": "VIU_TYPE_NAME",
}
PETROL_INVOICE_TOTAL = "Fatura_Toplam_Tutari"

# Petrol's API layout.
PETROL_API = {
    "external_id": ("rrpid", "stationTrnxId"),
    "event_dt": ("transactionDate", "date"),
    "plate": ("plate",),
    "fuel_type_raw": ("productName", "productType"),
    "liters": ("quantity", "totalQuantity"),
    "unit_price_try": ("unitPrice",),
    "amount_try": ("amount", "totalAmount"),
    "station_code": ("stationId", "dealerCode"),
    "station_name": ("dealerName", "stationName"),
    "station_city": ("cityName",),
    "receipt_no": ("receiptNo",),
    "card_no": ("cardNo", "viuId"),
    "group_name": ("fleetGroupName",),
    "odometer": ("totalKm",),
    "sale_type": ("transactionType", "operationType"),
    "department_code": ("fleetId",),
}

# Turpak sale fields loaded into the event table. Monetary fields are intentionally excluded.
TURPAK_API = {
    "external_id": "id",
    "event_dt": "saleBegin",
    "plate": "licensePlateNr",
    "fuel_type_raw": "productName",
    "liters": "volume",
    "station_code": "stationCode",
    "group_name": "groupName",
    "odometer": "odoMeter",
}

# All Turpak sale fields, keyed by raw pump sales column, including aliases from other API versions.
TURPAK_RAW = {
    "sale_id": (
        "id",
        "saleId",
        "salesId",
        "transactionId",
        "receiptNo",
        "receipt_no",
        "fisNo",
        "documentNo",
    ),
    "sale_begin": ("saleBegin",),
    "sale_end": (
        "saleEnd",
        "saleDate",
        "saleDateTime",
        "salesDate",
        "date",
        "createdDate",
        "transactionDate",
        "saleDateStr",
    ),
    "product_id": ("productID",),
    "product_name": (
        "productName",
        "fuelType",
        "fuelTypeName",
        "product",
        "fuelName",
        "fuel_type",
    ),
    "license_plate_nr": ("licensePlateNr", "plate", "plateNo", "vehiclePlate"),
    "pump_nr": ("pumpNr",),
    "unit_price": ("unitPrice", "unit_price", "pricePerLiter"),
    "volume": ("volume", "liters", "litre", "quantity"),
    "total": ("total", "amount", "totalAmount", "totalPrice", "price", "netAmount"),
    "id_unit_code": ("cardNo", "cardNumber", "card_no", "idUnitCode"),
    "engine_hour": ("engineHour",),
    "odo_meter": ("odoMeter", "odometer", "km", "kilometer"),
    "fleet_code": ("departmentCode", "department_code", "fleetCode"),
    "station_code": ("stationCode", "station_code"),
    "group_code": ("groupCode",),
    "group_name": ("groupName", "group_name"),
}
# Fields returned by only some API versions, keyed by archive column.
TURPAK_OPTIONAL = {
    "discount_try": ("discount", "discountAmount", "discount_try"),
    "station_name": ("stationName", "station_name", "station"),
    "station_city": ("stationCity", "city", "station_city"),
    "receipt_no": ("receiptNo", "receipt_no", "fisNo", "documentNo"),
    "card_type": ("cardType", "card_type"),
    "sale_type": ("saleType", "sale_type"),
}
