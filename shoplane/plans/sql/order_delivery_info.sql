-- Shipping address block per order, '' for missing parts.
WITH j AS (
    SELECT o.OrderId, a.AddressId AS selectedAddressId,
           coalesce(a.Address1, '') AS streetAddress, coalesce(a.Address2, '') AS Address2,
           coalesce(a.CityOrSuburb, '') AS postalAddress, coalesce(a.Province, '') AS state,
           coalesce(a.ZipCode, '') AS zipcode, coalesce(a.Country, '') AS country,
           coalesce(a.Label, '') AS addressLabel, coalesce(a.AddressType, '') AS addressType
    FROM shop_order o LEFT JOIN address a ON a.AddressId = o.ShippingAddrID
)
SELECT *, CASE WHEN Address2 <> '' THEN Address2 || ', ' ELSE '' END
          || postalAddress || ', ' || state || ' ' || zipcode || ', ' || country AS line2
FROM j
