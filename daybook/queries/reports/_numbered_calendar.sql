SELECT *,
       list_position(
           ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira',
            'Sexta-feira', 'Sábado'],
           weekday
       )::INTEGER AS weekday_no,
       coalesce(is_business_day, 0) AS business
FROM work_calendar
