-- uses: property_dim
SELECT property_id, property_name, market_id, property_class FROM property_dim WHERE is_active
